with pg as (select * from player_game_logs qualify row_number() over (partition by PLAYER_ID, GAME_ID) = 1),
totals as (
    select PLAYER_ID, season, season_type,
        min(regexp_replace(PLAYER_NAME, '^\s+|\s+$', '', 'g')) as player_name,
        count(MIN) as games,
        cast(coalesce(sum(PTS), 0) as bigint) as pts,
        cast(coalesce(sum(REB), 0) as bigint) as reb,
        cast(coalesce(sum(AST), 0) as bigint) as ast
    from pg group by PLAYER_ID, season, season_type
)
select PLAYER_ID, season, season_type, player_name, games, pts, reb, ast,
    case when games > 0 then cast(pts as double) / games end as ppg
from totals
