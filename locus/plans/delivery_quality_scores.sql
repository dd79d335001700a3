-- Per health survey delivery: location and coordinate pass rates, score and review flags.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM health_survey),
m AS (SELECT DISTINCT level, name FROM master_names),
t AS (
  SELECT source_file, line_no,
    regexp_replace(district, '^\s+|\s+$', '', 'g') AS d, regexp_replace(subcounty, '^\s+|\s+$', '', 'g') AS s,
    regexp_replace(parish, '^\s+|\s+$', '', 'g') AS p, regexp_replace(village, '^\s+|\s+$', '', 'g') AS v,
    geo_points_latitude AS la, geo_points_longitude AS lo
  FROM lines
), checked AS (
  SELECT source_file, line_no,
    (SELECT count(*) FROM m) = 0 OR NOT (
         (d IS NOT NULL AND d NOT IN (SELECT name FROM m WHERE level = 'district'))
      OR (s IS NOT NULL AND s NOT IN (SELECT name FROM m WHERE level = 'subcounty'))
      OR (p IS NOT NULL AND p NOT IN (SELECT name FROM m WHERE level = 'parish'))
      OR (v IS NOT NULL AND v NOT IN (SELECT name FROM m WHERE level = 'village'))) AS valid,
    CASE WHEN la IS NULL OR lo IS NULL THEN 'missing'
         WHEN NOT regexp_full_match(la, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
           OR NOT regexp_full_match(lo, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN 'invalid_format'
         WHEN TRY_CAST(trim(la) AS DOUBLE) BETWEEN -1.5 AND 4.0 AND TRY_CAST(trim(lo) AS DOUBLE) BETWEEN 29.5 AND 35.0 THEN 'valid'
         ELSE 'out_of_bounds' END AS status
  FROM t
), rates AS (
  SELECT source_file, CAST(count(*) AS BIGINT) AS lines,
    100.0 * count(*) FILTER (WHERE valid) / count(*) AS location_rate,
    CASE WHEN count(*) FILTER (WHERE status <> 'missing') > 0
         THEN 100.0 * count(*) FILTER (WHERE status = 'valid') / count(*) FILTER (WHERE status <> 'missing') END AS coordinate_rate,
    count(*) FILTER (WHERE status <> 'valid') > 0 AS coordinate_issue
  FROM checked GROUP BY source_file
)
SELECT source_file, lines, CAST(location_rate AS DOUBLE) AS location_rate, CAST(coordinate_rate AS DOUBLE) AS coordinate_rate,
  CAST(CASE WHEN coordinate_rate IS NULL THEN location_rate ELSE (location_rate + coordinate_rate) / 2 END AS DOUBLE) AS score,
  CASE WHEN coordinate_rate IS NULL THEN location_rate ELSE (location_rate + coordinate_rate) / 2 END < 80 AS needs_review,
  coordinate_issue
FROM rates
