-- The raw district of the first data line of each health survey delivery.
WITH firsts AS (SELECT source_file, min(line_no) AS first_line FROM health_survey GROUP BY source_file)
SELECT DISTINCT f.source_file, f.first_line, h.district
FROM firsts f JOIN health_survey h ON h.source_file = f.source_file AND h.line_no = f.first_line
