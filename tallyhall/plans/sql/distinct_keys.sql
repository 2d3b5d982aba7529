with typed as (
    select
        title,
        case when regexp_full_match(revenue, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') then try_cast(round(try_cast(trim(revenue) as double)) as integer) end as revenue,
        case when regexp_full_match(domestic_rev, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') then try_cast(round(try_cast(trim(domestic_rev) as double)) as integer) end as domestic_rev,
        case when regexp_full_match(foreign_rev, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') then try_cast(round(try_cast(trim(foreign_rev) as double)) as integer) end as foreign_rev,
        case when regexp_full_match(replace(release_date, '/', '-'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') then cast(try_strptime(replace(release_date, '/', '-'), '%Y-%m-%d') as date) end as first_seen_date
    from manual_adds
),
excluded as (select value as movie from draft_rules where type = 'exclusion'),
movie_rules as (select value as movie, case when regexp_full_match(multiplier, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') then try_cast(trim(multiplier) as float) end as multiplier from draft_rules where type = 'movie'),
round_rules as (select value as round, case when regexp_full_match(multiplier, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') then try_cast(trim(multiplier) as float) end as multiplier from draft_rules where type = 'round')
select distinct 'manual_adds' as list, title as key from typed
union
select distinct 'exclusions', movie from excluded
