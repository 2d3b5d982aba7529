with tg as (select * from team_game_logs qualify row_number() over (partition by TEAM_ID, GAME_ID) = 1),
rec as (
    select TEAM_ID, season, season_type,
        count(case when WL = 'W' then 1 end) as wins, count(case when WL = 'L' then 1 end) as losses,
        cast(coalesce(sum(PTS), 0) as bigint) as points
    from tg group by TEAM_ID, season, season_type
),
pct as (select *, cast(wins as double) / (wins + losses) as win_pct from rec where season_type = 'regular_season' and wins + losses > 0)
select season, TEAM_ID, wins, losses, win_pct,
    cast(row_number() over (partition by season order by win_pct desc, wins desc, TEAM_ID asc) as integer) as rank
from pct
