select 'playergamelogs' as endpoint, 'playergamelogs/season=' || season || '/season_type=' || season_type as slice_key, count(*) as rows
from player_game_logs group by season, season_type
union all
select 'teamgamelogs', 'teamgamelogs/season=' || season || '/season_type=' || season_type, count(*)
from team_game_logs group by season, season_type
union all
select 'playerindex', 'playerindex/season=' || season, count(*)
from player_index group by season
