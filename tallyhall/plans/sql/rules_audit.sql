with checked as (
    select type, value, multiplier,
        case
            when type not in ('exclusion', 'movie', 'round') then 'unknown_type'
            when value = '' then 'blank_value'
            when type in ('movie', 'round') and multiplier = '' then 'no_multiplier'
            when type in ('movie', 'round') and (case when regexp_full_match(multiplier, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') then try_cast(trim(multiplier) as float) end) is null then 'bad_multiplier'
        end as problem
    from draft_rules
)
select * from checked where problem is not null
