-- One school per distinct raw key of primary enrolment, first non-null values in line order.
WITH lines AS (
  SELECT DISTINCT ON (source_file, line_no) * FROM enrolment_primary
  WHERE district IS NOT NULL AND county IS NOT NULL AND subcounty IS NOT NULL AND parish IS NOT NULL
    AND school_name IS NOT NULL AND ownership IS NOT NULL
)
SELECT district, county, subcounty, parish, school_name, ownership,
  arg_min(source_file, (source_file, line_no)) AS source_file,
  arg_min(line_no, (source_file, line_no)) AS line_no,
  arg_min(year, (source_file, line_no)) FILTER (WHERE year IS NOT NULL) AS year,
  arg_min(gender, (source_file, line_no)) FILTER (WHERE gender IS NOT NULL) AS gender,
  arg_min(subtotal, (source_file, line_no)) FILTER (WHERE subtotal IS NOT NULL) AS subtotal
FROM lines
GROUP BY district, county, subcounty, parish, school_name, ownership
