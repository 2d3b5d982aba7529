with tg as (select * from team_game_logs qualify row_number() over (partition by TEAM_ID, GAME_ID) = 1),
rec as (
    select TEAM_ID, season, season_type,
        count(case when WL = 'W' then 1 end) as wins, count(case when WL = 'L' then 1 end) as losses,
        cast(coalesce(sum(PTS), 0) as bigint) as points
    from tg group by TEAM_ID, season, season_type
)
select TEAM_ID, season, season_type, wins, losses,
    case when wins + losses > 0 then cast(wins as double) / (wins + losses) end as win_pct, points
from rec
