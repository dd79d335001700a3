-- Coordinate status of each health survey line.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM health_survey),
parsed AS (
  SELECT source_file, line_no, geo_points_latitude AS la, geo_points_longitude AS lo,
         regexp_full_match(geo_points_latitude, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AS la_ok,
         regexp_full_match(geo_points_longitude, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AS lo_ok
  FROM lines
)
SELECT source_file, line_no,
  CASE WHEN la IS NULL OR lo IS NULL THEN 'missing'
       WHEN NOT la_ok OR NOT lo_ok THEN 'invalid_format'
       WHEN TRY_CAST(trim(la) AS DOUBLE) BETWEEN -1.5 AND 4.0
        AND TRY_CAST(trim(lo) AS DOUBLE) BETWEEN 29.5 AND 35.0 THEN 'valid'
       ELSE 'out_of_bounds' END AS status
FROM parsed
