-- The health facility nearest to each surveyed school, by comparing all pairs.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM health_survey),
read AS (
  SELECT source_file, line_no, health_facility_name, TRY_CAST(trim(geo_points_latitude) AS DOUBLE) AS la, TRY_CAST(trim(geo_points_longitude) AS DOUBLE) AS lo
  FROM lines
),
facilities AS (SELECT * FROM read WHERE la BETWEEN -1.5 AND 4.0 AND lo BETWEEN 29.5 AND 35.0),
schools AS (
  SELECT record_id, geo_location_latitude AS la, geo_location_longitude AS lo FROM school_survey
  WHERE geo_location_latitude BETWEEN -1.5 AND 4.0 AND geo_location_longitude BETWEEN 29.5 AND 35.0
),
pairs AS (
  SELECT record_id, source_file, line_no, health_facility_name,
         2 * 6371.0 * asin(least(1.0, sqrt(power(sin(radians(f.la - s.la) / 2), 2) + cos(radians(s.la)) * cos(radians(f.la)) * power(sin(radians(f.lo - s.lo) / 2), 2)))) AS km
  FROM schools s CROSS JOIN facilities f
),
nearest AS (
  SELECT record_id, min({'km': km, 'source_file': source_file, 'line_no': line_no, 'name': health_facility_name}) AS n
  FROM pairs GROUP BY record_id
)
SELECT record_id, n.km, n.source_file, n.line_no, n.name FROM school_survey LEFT JOIN nearest USING (record_id)
