select title, 'revenue' as column_name, revenue as raw_value from manual_adds where revenue <> '' and (case when regexp_full_match(revenue, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') then try_cast(round(try_cast(trim(revenue) as double)) as integer) end) is null
union all
select title, 'domestic_rev' as column_name, domestic_rev as raw_value from manual_adds where domestic_rev <> '' and (case when regexp_full_match(domestic_rev, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') then try_cast(round(try_cast(trim(domestic_rev) as double)) as integer) end) is null
union all
select title, 'foreign_rev' as column_name, foreign_rev as raw_value from manual_adds where foreign_rev <> '' and (case when regexp_full_match(foreign_rev, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') then try_cast(round(try_cast(trim(foreign_rev) as double)) as integer) end) is null
union all
select title, 'release_date' as column_name, release_date as raw_value from manual_adds where release_date <> '' and (case when regexp_full_match(replace(release_date, '/', '-'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') then cast(try_strptime(replace(release_date, '/', '-'), '%Y-%m-%d') as date) end) is null
