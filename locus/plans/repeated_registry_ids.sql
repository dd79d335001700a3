-- Facility IDs stored more than once, with their subcounties.
SELECT facility_id, CAST(count(*) AS BIGINT) AS copies,
       list_sort(list(DISTINCT subcounty) FILTER (WHERE subcounty IS NOT NULL)) AS subcounties,
       CAST(count(*) - 1 AS BIGINT) AS rows_removed
FROM facility_registry
GROUP BY facility_id
HAVING count(*) > 1
