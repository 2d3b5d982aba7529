with pg as (select * from player_game_logs qualify row_number() over (partition by PLAYER_ID, GAME_ID) = 1)
select PLAYER_ID, GAME_ID, GAME_DATE, PTS,
    avg(PTS) over w as rolling_avg_pts,
    cast(count(*) over w as integer) as games_in_window
from pg where PTS is not null
window w as (partition by PLAYER_ID, season, season_type order by GAME_DATE, GAME_ID rows between 9 preceding and current row)
