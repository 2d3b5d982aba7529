select PLAYER_ID, GAME_ID, count(*) as copies from player_game_logs group by PLAYER_ID, GAME_ID having count(*) >= 2
