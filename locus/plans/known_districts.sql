-- Districts named in the health survey, flagged when in the master list.
WITH d AS (
  SELECT DISTINCT regexp_replace(district, '^\s+|\s+$', '', 'g') AS district
  FROM health_survey WHERE district IS NOT NULL
)
SELECT district, district IN (SELECT name FROM master_names WHERE level = 'district') AS known
FROM d WHERE district <> ''
