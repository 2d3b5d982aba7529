with pg as (select * from player_game_logs qualify row_number() over (partition by PLAYER_ID, GAME_ID) = 1),
totals as (
    select PLAYER_ID, season, season_type,
        min(regexp_replace(PLAYER_NAME, '^\s+|\s+$', '', 'g')) as player_name,
        count(MIN) as games,
        cast(coalesce(sum(PTS), 0) as bigint) as pts,
        cast(coalesce(sum(REB), 0) as bigint) as reb,
        cast(coalesce(sum(AST), 0) as bigint) as ast
    from pg group by PLAYER_ID, season, season_type
),
ranked as (
    select season, cast(row_number() over (partition by season order by cast(pts as double) / games desc, PLAYER_ID asc) as integer) as rank,
        PLAYER_ID, player_name, games, cast(pts as double) / games as ppg
    from totals where season_type = 'regular_season' and games >= 10
)
select * from ranked where rank <= 10
