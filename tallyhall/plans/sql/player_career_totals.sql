with pg as (select * from player_game_logs qualify row_number() over (partition by PLAYER_ID, GAME_ID) = 1)
select PLAYER_ID, count(distinct season) as seasons, count(MIN) as games, cast(coalesce(sum(PTS), 0) as bigint) as pts,
    min(season) as first_season, max(season) as last_season
from pg group by PLAYER_ID
