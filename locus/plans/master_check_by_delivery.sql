-- The places of every delivery against the master list: valid and invalid lines, the missing names, what to do.
WITH lines AS (
  SELECT DISTINCT 'enrolment_primary' AS dataset, source_file, line_no, district, subcounty, parish, NULL AS village FROM enrolment_primary
  UNION ALL SELECT DISTINCT 'enrolment_secondary', source_file, line_no, district, subcounty, NULL, NULL FROM enrolment_secondary
  UNION ALL SELECT DISTINCT 'exam_results', source_file, line_no, district, "Subcounty", "Parish", NULL FROM exam_results
  UNION ALL SELECT DISTINCT 'institution_counts', source_file, line_no, district, subcounty, NULL, NULL FROM institution_counts
  UNION ALL SELECT DISTINCT 'health_survey', source_file, line_no, district, subcounty, parish, village FROM health_survey
), names AS (
  SELECT dataset, source_file, line_no, level, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name
  FROM lines UNPIVOT (name FOR level IN (district, subcounty, parish, village))
), missing AS (
  SELECT n.* FROM names n ANTI JOIN master_names m ON m.level = n.level AND m.name = n.name
  WHERE EXISTS (FROM master_names)
), invalid AS (
  SELECT dataset, source_file, count(DISTINCT line_no) AS n,
    coalesce(list_sort(list(DISTINCT name) FILTER (WHERE level = 'district')), []) AS d,
    coalesce(list_sort(list(DISTINCT name) FILTER (WHERE level = 'subcounty')), []) AS s,
    coalesce(list_sort(list(DISTINCT name) FILTER (WHERE level = 'parish')), []) AS p,
    coalesce(list_sort(list(DISTINCT name) FILTER (WHERE level = 'village')), []) AS v
  FROM missing GROUP BY ALL
), files AS (SELECT dataset, source_file, count(*) AS n FROM lines GROUP BY ALL)
SELECT f.dataset, f.source_file, f.n - coalesce(i.n, 0) AS valid_records, coalesce(i.n, 0) AS invalid_records,
  coalesce(d, []) AS missing_districts, coalesce(s, []) AS missing_subcounties, coalesce(p, []) AS missing_parishes, coalesce(v, []) AS missing_villages,
  CASE WHEN i.n > 0 THEN ['Review missing locations and update master locations file', 'Consider standardizing location name variations'] ELSE [] END AS recommendations
FROM files f LEFT JOIN invalid i USING (dataset, source_file)
