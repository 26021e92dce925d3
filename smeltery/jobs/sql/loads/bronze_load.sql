select table_name, load_order,
    count(line_text) filter (reason is null) as rows_written,
    count(reason) as rows_rejected,
    coalesce(sum(len(fields) - list_count(fields)) filter (reason is null), 0)::bigint
        as null_fields
from extract_columns left join judged_lines on target_table = table_name
group by all
