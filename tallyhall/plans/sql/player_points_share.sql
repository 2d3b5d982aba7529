with pg as (select * from player_game_logs qualify row_number() over (partition by PLAYER_ID, GAME_ID) = 1), tg as (select * from team_game_logs qualify row_number() over (partition by TEAM_ID, GAME_ID) = 1)
select p.PLAYER_ID, p.GAME_ID, p.TEAM_ID, p.PTS as pts, t.PTS as team_pts,
    case when t.PTS is not null and t.PTS <> 0 then cast(p.PTS as double) / t.PTS end as share
from pg p join tg t on p.GAME_ID = t.GAME_ID and p.TEAM_ID = t.TEAM_ID
where p.PTS is not null
