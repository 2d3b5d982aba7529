with tg as (select * from team_game_logs qualify row_number() over (partition by TEAM_ID, GAME_ID) = 1),
games as (
    select GAME_ID,
        any_value(season) as season, any_value(season_type) as season_type, min(GAME_DATE) as game_date,
        max(case when MATCHUP like '% vs. %' then TEAM_ID end) as home_team_id,
        max(case when MATCHUP like '% @ %' then TEAM_ID end) as away_team_id,
        max(case when MATCHUP like '% vs. %' then PTS end) as home_pts,
        max(case when MATCHUP like '% @ %' then PTS end) as away_pts,
        max(case when WL = 'W' then TEAM_ID end) as winner_team_id
    from tg group by GAME_ID
    having max(case when MATCHUP like '% vs. %' then TEAM_ID end) is not null
        and max(case when MATCHUP like '% @ %' then TEAM_ID end) is not null
)
select * from games
