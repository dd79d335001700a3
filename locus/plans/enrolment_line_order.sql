-- Primary enrolment lines loaded once each, missing-value tokens as null, with their line order.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM enrolment_primary)
SELECT source_file, line_no,
  CASE WHEN district IN ('', 'nan', 'NaN', 'Nan', 'None') THEN NULL ELSE district END AS district,
  CASE WHEN county IN ('', 'nan', 'NaN', 'Nan', 'None') THEN NULL ELSE county END AS county,
  CASE WHEN subcounty IN ('', 'nan', 'NaN', 'Nan', 'None') THEN NULL ELSE subcounty END AS subcounty,
  CASE WHEN parish IN ('', 'nan', 'NaN', 'Nan', 'None') THEN NULL ELSE parish END AS parish,
  CASE WHEN school_name IN ('', 'nan', 'NaN', 'Nan', 'None') THEN NULL ELSE school_name END AS school_name,
  CASE WHEN ownership IN ('', 'nan', 'NaN', 'Nan', 'None') THEN NULL ELSE ownership END AS ownership,
  year,
  CASE WHEN gender IN ('', 'nan', 'NaN', 'Nan', 'None') THEN NULL ELSE gender END AS gender,
  p1,
  p2,
  p3,
  p4,
  p5,
  p6,
  p7,
  subtotal,
  CAST(row_number() OVER (ORDER BY source_file, line_no) AS BIGINT) AS ord
FROM lines
