-- A country-wide code for every place path of the health survey; the last line's names are kept.
WITH t AS (
  SELECT source_file, line_no,
    nullif(regexp_replace(district, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g'), '') AS district,
    nullif(regexp_replace(subcounty, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g'), '') AS subcounty,
    nullif(regexp_replace(parish, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g'), '') AS parish,
    nullif(regexp_replace(village, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g'), '') AS village
  FROM health_survey
), coded AS (
  SELECT 'UG.' || coalesce(regexp_replace(regexp_replace(strip_accents(lower(district)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), 'unknown') || '.' || coalesce(regexp_replace(regexp_replace(strip_accents(lower(subcounty)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), 'unknown') || '.' || coalesce(regexp_replace(regexp_replace(strip_accents(lower(parish)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), 'unknown') || '.' || coalesce(regexp_replace(regexp_replace(strip_accents(lower(village)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), 'unknown') AS unified_code,
    district, subcounty, parish, village, source_file, line_no
  FROM t WHERE district IS NOT NULL
)
SELECT unified_code,
  arg_max(district, (source_file, line_no)) AS district,
  arg_max(subcounty, (source_file, line_no)) AS subcounty,
  arg_max(parish, (source_file, line_no)) AS parish,
  arg_max(village, (source_file, line_no)) AS village
FROM coded GROUP BY unified_code
