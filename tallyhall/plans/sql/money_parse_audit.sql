with cells as (
    select 'worldwide_gross' as column_name,
        case
            when worldwide_gross is null then 'null'
            when worldwide_gross = '' then 'empty'
            when worldwide_gross = '-' then 'dash'
            when regexp_full_match(replace(worldwide_gross[2:], ',', ''), '[0-9]+')
                then case when length(ltrim(replace(worldwide_gross[2:], ',', ''), '0')) < 10
                          or (length(ltrim(replace(worldwide_gross[2:], ',', ''), '0')) = 10 and ltrim(replace(worldwide_gross[2:], ',', ''), '0') <= '2147483647')
                     then 'parsed' else 'overflow' end
            else 'other'
        end as outcome
    from box_office_snapshots
    union all
    select 'domestic_gross' as column_name,
        case
            when domestic_gross is null then 'null'
            when domestic_gross = '' then 'empty'
            when domestic_gross = '-' then 'dash'
            when regexp_full_match(replace(domestic_gross[2:], ',', ''), '[0-9]+')
                then case when length(ltrim(replace(domestic_gross[2:], ',', ''), '0')) < 10
                          or (length(ltrim(replace(domestic_gross[2:], ',', ''), '0')) = 10 and ltrim(replace(domestic_gross[2:], ',', ''), '0') <= '2147483647')
                     then 'parsed' else 'overflow' end
            else 'other'
        end as outcome
    from box_office_snapshots
    union all
    select 'foreign_gross' as column_name,
        case
            when foreign_gross is null then 'null'
            when foreign_gross = '' then 'empty'
            when foreign_gross = '-' then 'dash'
            when regexp_full_match(replace(foreign_gross[2:], ',', ''), '[0-9]+')
                then case when length(ltrim(replace(foreign_gross[2:], ',', ''), '0')) < 10
                          or (length(ltrim(replace(foreign_gross[2:], ',', ''), '0')) = 10 and ltrim(replace(foreign_gross[2:], ',', ''), '0') <= '2147483647')
                     then 'parsed' else 'overflow' end
            else 'other'
        end as outcome
    from box_office_snapshots
)
select column_name, outcome, count(*) as lines from cells group by column_name, outcome
