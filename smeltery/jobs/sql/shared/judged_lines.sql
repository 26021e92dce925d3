-- Each data line of the extracts with its fields, and the reason if it is rejected.
with stripped as (
    select file_name, target_table, types, regexp_replace(line_text, '\r$', '') as line_text
    from extract_lines join extract_columns on target_table = table_name
    where line_no <> 1
), split as (
    select *, [nullif(field, '') for field in string_split(line_text, ',')] as fields
    from stripped
    where trim(line_text, ' ') <> ''
), tested as (
    select *, [
        case
            when fields[i] is null or types[i] = 'string' then true
            when types[i] = 'int' then regexp_full_match(fields[i], '[+-]?\d+')
                and try_cast(fields[i] as int) is not null
            when types[i] = 'bigint' then regexp_full_match(fields[i], '[+-]?\d+')
                and try_cast(fields[i] as bigint) is not null
            else regexp_full_match(fields[i], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?')
                and (types[i] <> 'date' or length(fields[i]) = 10)
                and fields[i] >= '0001'
                and try_cast(fields[i][:10] as date) is not null
        end
        for i in generate_series(1, len(types))
    ] as valid
    from split
)
select file_name, target_table, line_text, fields,
    case
        when len(fields) <> len(types) then 'field_count'
        when list_contains(valid, false) then 'bad_value'
        when list_max([length(fields[i]) for i in generate_series(1, len(types))
                       if types[i] = 'string']) > 50 then 'too_long'
    end as reason
from tested
