-- Facility and aggregated scores of each delivered file, and its data type.
WITH f AS (
  SELECT file_name, lower(file_name) AS n, list_transform(columns, lambda h: lower(h)) AS h, first_row FROM file_catalog
), s AS (
  SELECT file_name,
    CAST(contains(n, 'facility') AS INT) + CAST(contains(n, 'health') AS INT) + CAST(contains(n, 'school') AS INT)
      + CAST(contains(n, 'clinic') AS INT) + CAST(contains(n, 'hospital') AS INT) + CAST(contains(n, 'centre') AS INT)
      + CAST(contains(n, 'center') AS INT)
      + CASE WHEN len(list_filter(h, lambda x: contains(x, 'facility') OR contains(x, 'clinic') OR contains(x, 'hospital')
                                        OR contains(x, 'centre'))) > 0 THEN 3 ELSE 0 END
      + CASE WHEN len(list_filter(h, lambda x: contains(x, 'lat') OR contains(x, 'geo'))) > 0 THEN 2 ELSE 0 END AS fs,
    CAST(contains(n, 'population') AS INT) + CAST(contains(n, 'demographic') AS INT) + CAST(contains(n, 'economic') AS INT)
      + CAST(contains(n, 'summary') AS INT) + CAST(contains(n, 'total') AS INT) + CAST(contains(n, 'count') AS INT)
      + CASE WHEN len(list_filter(h, lambda x: contains(x, 'total') OR contains(x, 'sum') OR contains(x, 'count'))) > 0 THEN 2 ELSE 0 END
      + CASE WHEN len(list_filter(first_row, lambda x: contains(x, '%'))) > 0 THEN 2 ELSE 0 END AS ags
  FROM f
)
SELECT file_name, CAST(fs AS BIGINT) AS facility_score, CAST(ags AS BIGINT) AS aggregated_score,
       CASE WHEN ags > fs THEN 'aggregated' ELSE 'facility' END AS data_type
FROM s
