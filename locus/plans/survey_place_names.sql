-- Distinct trimmed place names per level found in the health survey.
WITH names AS (
  SELECT 'district' AS level, district AS name FROM health_survey
  UNION ALL SELECT 'subcounty', subcounty FROM health_survey
  UNION ALL SELECT 'parish', parish FROM health_survey
  UNION ALL SELECT 'village', village FROM health_survey
), trimmed AS (SELECT level, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name FROM names WHERE name IS NOT NULL)
SELECT DISTINCT level, name FROM trimmed WHERE name <> ''
