with p as (
    select fetch_id, endpoint, season,
        case when endpoint in ('playergamelogs', 'teamgamelogs') then season_type end as season_type,
        fetched_at, http_status, payload,
        case when coalesce(json_valid(payload), false) then json_type(payload) = 'OBJECT' and ltrim(payload) like '{%' else false end as is_object
    from api_payloads
),
f as (
    select *, case when is_object then json_extract(payload, '$.resultSets[0]') end as first_set from p
),
g as (
    select *,
        case when json_type(first_set, '$.headers') = 'ARRAY' then json_extract_string(first_set, '$.headers[*]') end as headers,
        case when json_type(first_set, '$.rowSet') = 'ARRAY' then json_extract(first_set, '$.rowSet[*]') end as rows
    from f
),
h as (
    select *,
        headers is not null and rows is not null and coalesce(list_bool_and(list_transform(rows,
            lambda r: coalesce(json_type(r) = 'ARRAY' and json_array_length(r) = len(headers), false))), true) as shaped
    from g
),
classified as (
    select *,
        case when http_status <> 200 then 'http_status' when not is_object then 'not_json' when not shaped then 'bad_shape' end as reason
    from h
),
catalog as (
    select *,
        case when reason is not null then 'malformed' when len(rows) = 0 then 'empty' else 'usable' end as status,
        row_number() over (partition by fetch_id) as copy_no
    from classified
),
fetches as (select * from catalog where copy_no = 1),
seasons as (select cast(unnest(generate_series(1946, 2024)) as bigint) as season),
requests as (
    select e.endpoint, s.season, t.season_type
    from (select unnest(['playergamelogs', 'teamgamelogs']) as endpoint) e, seasons s,
         (select unnest(['regular_season', 'playoffs']) as season_type) t
    union all
    select 'playerindex', season, null from seasons
),
by_status as (
    select endpoint, season, season_type,
        count(case when status = 'usable' then 1 end) as usable_fetches,
        count(case when status = 'empty' then 1 end) as empty_fetches,
        count(case when status = 'malformed' then 1 end) as malformed_fetches
    from fetches where season between 1946 and 2024 group by endpoint, season, season_type
),
lake_rows as (
    select 'playergamelogs/season=' || season || '/season_type=' || season_type as slice_key, count(*) as n from player_game_logs group by season, season_type
    union all
    select 'teamgamelogs/season=' || season || '/season_type=' || season_type, count(*) from team_game_logs group by season, season_type
    union all
    select 'playerindex/season=' || season, count(*) from player_index group by season
),
joined as (
    select r.endpoint, r.season, r.season_type,
        r.endpoint || '/season=' || r.season || coalesce('/season_type=' || r.season_type, '') as slice_key,
        coalesce(b.usable_fetches, 0) as usable_fetches, coalesce(b.empty_fetches, 0) as empty_fetches,
        coalesce(b.malformed_fetches, 0) as malformed_fetches
    from requests r left join by_status b
        on r.endpoint = b.endpoint and r.season = b.season and r.season_type is not distinct from b.season_type
)
select j.*, cast(coalesce(l.n, 0) as bigint) as lake_rows,
    case when usable_fetches > 0 then 'replace' when coalesce(l.n, 0) > 0 then 'keep' else 'missing' end as action
from joined j left join lake_rows l on j.slice_key = l.slice_key
