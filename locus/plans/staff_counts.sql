-- The eleven staff count answers of the health survey as whole numbers, junk and blanks as 0.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM health_survey)
SELECT source_file, line_no,
  CAST(CASE WHEN regexp_full_match(laboratory_assistants, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trunc(CAST(trim(laboratory_assistants) AS DOUBLE)) ELSE 0 END AS BIGINT) AS laboratory_assistants,
  CAST(CASE WHEN regexp_full_match(laboratory_technicians, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trunc(CAST(trim(laboratory_technicians) AS DOUBLE)) ELSE 0 END AS BIGINT) AS laboratory_technicians,
  CAST(CASE WHEN regexp_full_match(medical_officers, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trunc(CAST(trim(medical_officers) AS DOUBLE)) ELSE 0 END AS BIGINT) AS medical_officers,
  CAST(CASE WHEN regexp_full_match(nursing_assistants, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trunc(CAST(trim(nursing_assistants) AS DOUBLE)) ELSE 0 END AS BIGINT) AS nursing_assistants,
  CAST(CASE WHEN regexp_full_match(clinical_officers, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trunc(CAST(trim(clinical_officers) AS DOUBLE)) ELSE 0 END AS BIGINT) AS clinical_officers,
  CAST(CASE WHEN regexp_full_match(enrolled_midwives, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trunc(CAST(trim(enrolled_midwives) AS DOUBLE)) ELSE 0 END AS BIGINT) AS enrolled_midwives,
  CAST(CASE WHEN regexp_full_match(nursing_officers, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trunc(CAST(trim(nursing_officers) AS DOUBLE)) ELSE 0 END AS BIGINT) AS nursing_officers,
  CAST(CASE WHEN regexp_full_match(vhtschws, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trunc(CAST(trim(vhtschws) AS DOUBLE)) ELSE 0 END AS BIGINT) AS vhtschws,
  CAST(CASE WHEN regexp_full_match(comprehensive_enrolled_nurse, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trunc(CAST(trim(comprehensive_enrolled_nurse) AS DOUBLE)) ELSE 0 END AS BIGINT) AS comprehensive_enrolled_nurse,
  CAST(CASE WHEN regexp_full_match(enrolled_nurses, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trunc(CAST(trim(enrolled_nurses) AS DOUBLE)) ELSE 0 END AS BIGINT) AS enrolled_nurses,
  CAST(CASE WHEN regexp_full_match(health_information_assistants, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trunc(CAST(trim(health_information_assistants) AS DOUBLE)) ELSE 0 END AS BIGINT) AS health_information_assistants
FROM lines
