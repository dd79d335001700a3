-- Health facility names normalised for key building.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM health_survey)
SELECT source_file, line_no, coalesce(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(translate(regexp_replace(health_facility_name, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g'), '—–−''‘’"“”`´.,;()[]{}', '---'), '&', 'and'), 'Sch ', 'School '), 'Prim ', 'Primary '), 'Sec ', 'Secondary '), 'Jr ', 'Junior '), 'Sr ', 'Senior '), '[\s\x{00a0}]+', ' ', 'g'), '^ | $', '', 'g'), 'unknown') AS normalized_name
FROM lines
