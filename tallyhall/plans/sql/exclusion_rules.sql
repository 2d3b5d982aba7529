with excluded as (select value as movie from draft_rules where type = 'exclusion'),
movie_rules as (select value as movie, case when regexp_full_match(multiplier, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') then try_cast(trim(multiplier) as float) end as multiplier from draft_rules where type = 'movie'),
round_rules as (select value as round, case when regexp_full_match(multiplier, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') then try_cast(trim(multiplier) as float) end as multiplier from draft_rules where type = 'round')
select * from excluded
