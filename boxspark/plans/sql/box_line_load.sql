WITH raw_lines AS $current_lines
SELECT * EXCLUDE (fetched_at) FROM $typed_lines
