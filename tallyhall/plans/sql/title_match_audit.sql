with vals as (
    select distinct source, value from (
        select 'draft_board' as source, movie as value from draft_board
        union all select 'film_ratings', movie from film_ratings
        union all select 'manual_adds', title from manual_adds
        union all select 'draft_rules', value from draft_rules where type in ('movie', 'exclusion')
    ) where value <> ''
),
scraped as (select distinct release_group as t from box_office_snapshots where release_group is not null),
unmatched as (select * from vals where value not in (select t from scraped))
select u.source, u.value,
    (select min(s.t) from scraped s
     where lower(regexp_replace(s.t, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(u.value, '^\s+|\s+$', '', 'g'))) as folded_match
from unmatched u
