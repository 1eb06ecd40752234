-- Delimited sentiment lines split into text and the second five-pipe field.
SELECT line_id, split_part(value, '|||||', 1) AS text, split_part(value, '|||||', 2) AS label
FROM wire_lines WHERE channel = 'sentiment' AND contains(value, '|||||')
