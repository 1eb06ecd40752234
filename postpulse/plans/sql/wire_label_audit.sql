-- Lines per delivered label string and whether it is a valid label.
SELECT label, count(*) AS lines, label IN ('positive', 'neutral', 'negative') AS valid
FROM (SELECT split_part(value, '|||||', 2) AS label FROM wire_lines
      WHERE channel = 'sentiment' AND contains(value, '|||||'))
GROUP BY label
