with latest as (select * from player_index where season = (select max(season) from player_index)),
one as (select * from latest qualify row_number() over (partition by TEAM_ID, PERSON_ID) = 1)
select season, TEAM_ID, PERSON_ID, PLAYER_FIRST_NAME || ' ' || PLAYER_LAST_NAME as player_name, JERSEY_NUMBER as jersey, POSITION
from one
