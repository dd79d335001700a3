-- Health survey lines checked level by level against the master name list.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM health_survey),
m AS (SELECT DISTINCT level, name FROM master_names),
t AS (
  SELECT source_file, line_no,
    regexp_replace(district, '^\s+|\s+$', '', 'g') AS d, regexp_replace(subcounty, '^\s+|\s+$', '', 'g') AS s,
    regexp_replace(parish, '^\s+|\s+$', '', 'g') AS p, regexp_replace(village, '^\s+|\s+$', '', 'g') AS v
  FROM lines
), checked AS (
  SELECT source_file, line_no,
    CASE WHEN (SELECT count(*) FROM m) = 0 THEN CAST([] AS VARCHAR[]) ELSE list_filter([
      CASE WHEN d IS NOT NULL AND d NOT IN (SELECT name FROM m WHERE level = 'district') THEN 'district' END,
      CASE WHEN s IS NOT NULL AND s NOT IN (SELECT name FROM m WHERE level = 'subcounty') THEN 'subcounty' END,
      CASE WHEN p IS NOT NULL AND p NOT IN (SELECT name FROM m WHERE level = 'parish') THEN 'parish' END,
      CASE WHEN v IS NOT NULL AND v NOT IN (SELECT name FROM m WHERE level = 'village') THEN 'village' END
    ], lambda x: x IS NOT NULL) END AS missing_levels
  FROM t
)
SELECT source_file, line_no, len(missing_levels) = 0 AS valid, missing_levels FROM checked
