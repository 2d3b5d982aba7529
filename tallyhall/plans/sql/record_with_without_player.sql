with players as (select distinct on (PLAYER_ID, GAME_ID) * from player_game_logs),
teams as (select distinct on (TEAM_ID, GAME_ID) * from team_game_logs),
spans as (select distinct PLAYER_ID, TEAM_ID, season, season_type from players where MIN is not null),
games as (
    select s.*, t.WL,
        exists (
            select 1 from players p
            where p.PLAYER_ID = s.PLAYER_ID and p.TEAM_ID = s.TEAM_ID and p.GAME_ID = t.GAME_ID and p.MIN is not null
        ) as present
    from spans s left join teams t on t.TEAM_ID = s.TEAM_ID and t.season = s.season and t.season_type = s.season_type and t.WL in ('W', 'L')
),
counted as (
    select PLAYER_ID, TEAM_ID, season, season_type,
        count(*) filter (WL = 'W' and present) as wins_with, count(*) filter (WL = 'L' and present) as losses_with,
        count(*) filter (WL = 'W' and not present) as wins_without, count(*) filter (WL = 'L' and not present) as losses_without
    from games group by all
)
select *, wins_with / nullif(wins_with + losses_with, 0) - wins_without / nullif(wins_without + losses_without, 0) as pct_change
from counted
