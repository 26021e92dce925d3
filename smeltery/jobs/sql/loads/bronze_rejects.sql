select target_table, line_text, reason from judged_lines where reason is not null
