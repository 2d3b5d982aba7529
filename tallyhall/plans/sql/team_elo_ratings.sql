with recursive tg as (select * from team_game_logs qualify row_number() over (partition by TEAM_ID, GAME_ID) = 1),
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
),
played as (
    select row_number() over (order by game_date, GAME_ID) as n, home_team_id as h, away_team_id as a,
        cast(case when winner_team_id = home_team_id then 1.0 else 0.0 end as double) as s
    from games where winner_team_id is not null
),
replay(n, ratings, counts) as (
    select cast(0 as bigint), map(cast([] as bigint[]), cast([] as double[])), map(cast([] as bigint[]), cast([] as bigint[]))
    union all
    select p.n,
        map_concat(r.ratings, map([p.h, p.a], [coalesce(r.ratings[p.h], 1500.0::double) + (20.0::double * (p.s - 1.0::double / (1.0::double + pow(10.0::double, (coalesce(r.ratings[p.a], 1500.0::double) - coalesce(r.ratings[p.h], 1500.0::double) - 100.0::double) / 400.0::double)))), coalesce(r.ratings[p.a], 1500.0::double) - (20.0::double * (p.s - 1.0::double / (1.0::double + pow(10.0::double, (coalesce(r.ratings[p.a], 1500.0::double) - coalesce(r.ratings[p.h], 1500.0::double) - 100.0::double) / 400.0::double))))])),
        map_concat(r.counts, map([p.h, p.a], [coalesce(r.counts[p.h], 0) + 1, coalesce(r.counts[p.a], 0) + 1]))
    from replay r join played p on p.n = r.n + 1
),
final as (select * from replay where n = (select max(n) from played))
select unnest(map_keys(ratings)) as TEAM_ID, unnest(map_values(ratings)) as rating,
    unnest(list_transform(map_keys(ratings), lambda t: counts[t])) as games
from final
