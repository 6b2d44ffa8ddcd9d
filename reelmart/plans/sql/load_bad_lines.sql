-- The lines that keep their file from loading.
SELECT line_id, dataset, file_name, line_no, reason, field_no FROM judged_lines WHERE reason IS NOT NULL
