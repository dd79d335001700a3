-- Stable facility keys from the normalised name and the raw subcounty.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM health_survey)
SELECT source_file, line_no, regexp_replace(regexp_replace(strip_accents(lower(coalesce(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(translate(regexp_replace(health_facility_name, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g'), '—–−''‘’"“”`´.,;()[]{}', '---'), '&', 'and'), 'Sch ', 'School '), 'Prim ', 'Primary '), 'Sec ', 'Secondary '), 'Jr ', 'Junior '), 'Sr ', 'Senior '), '[\s\x{00a0}]+', ' ', 'g'), '^ | $', '', 'g'), 'unknown'))), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') || '_' || coalesce(regexp_replace(regexp_replace(strip_accents(lower(subcounty)), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g'), 'unknown') AS facility_id
FROM lines
