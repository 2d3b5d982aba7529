with sets as (
    select PERSON_ID, season, list_sort(list_distinct(list(TEAM_ID))) as teams from player_index group by PERSON_ID, season
),
prev as (
    select PERSON_ID, lag(season) over w as prev_season, season, lag(teams) over w as from_teams, teams as to_teams
    from sets window w as (partition by PERSON_ID order by season)
)
select * from prev where prev_season is not null and from_teams <> to_teams
