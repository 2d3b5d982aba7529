with keys as (
    select 'film_ratings' as source, movie as key_value from film_ratings
    union all select 'draft_board', movie from draft_board
    union all select 'movie_rules', value from draft_rules where type = 'movie'
    union all select 'round_rules', value from draft_rules where type = 'round'
)
select source, key_value, count(*) as copies from keys group by source, key_value having count(*) >= 2
