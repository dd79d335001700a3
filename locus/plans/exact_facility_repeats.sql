-- Groups of health survey lines repeating one facility name at one place.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM health_survey)
SELECT health_facility_name, district, subcounty, parish, village,
       CAST(count(*) AS BIGINT) AS copies,
       list_sort(list(source_file || '#' || CAST(line_no AS VARCHAR))) AS lines
FROM lines
WHERE health_facility_name IS NOT NULL AND district IS NOT NULL AND subcounty IS NOT NULL
  AND parish IS NOT NULL AND village IS NOT NULL
GROUP BY health_facility_name, district, subcounty, parish, village
HAVING count(*) > 1
