-- Each delivered file routed to its job, with the distinct lines found for it.
WITH c AS (
  SELECT file_name,
    CASE WHEN contains(lower(file_name), 'ple') AND contains(lower(file_name), 'analysis') THEN 'exam_results'
         WHEN contains(lower(file_name), 'number_of_institutions') OR contains(lower(file_name), 'institutions_count') THEN 'institution_counts'
         WHEN (contains(lower(file_name), 'enrollment') OR contains(lower(file_name), 'enrolment')) AND contains(lower(file_name), 'primary') THEN 'enrolment_primary'
         WHEN (contains(lower(file_name), 'enrollment') OR contains(lower(file_name), 'enrolment')) AND contains(lower(file_name), 'secondary') THEN 'enrolment_secondary'
         WHEN suffix(lower(file_name), 'primary_school_dataset.csv') THEN 'school_survey'
         ELSE 'health_survey' END AS job
  FROM file_catalog
), found AS (
  SELECT source_file, 'enrolment_primary' AS job, count(DISTINCT line_no) AS n FROM enrolment_primary GROUP BY source_file
  UNION ALL SELECT source_file, 'enrolment_secondary', count(DISTINCT line_no) FROM enrolment_secondary GROUP BY source_file
  UNION ALL SELECT source_file, 'exam_results', count(DISTINCT line_no) FROM exam_results GROUP BY source_file
  UNION ALL SELECT source_file, 'institution_counts', count(DISTINCT line_no) FROM institution_counts GROUP BY source_file
  UNION ALL SELECT source_file, 'health_survey', count(DISTINCT line_no) FROM health_survey GROUP BY source_file
)
SELECT c.file_name, c.job, CAST(coalesce(found.n, 0) AS BIGINT) AS rows_in,
       CASE WHEN coalesce(found.n, 0) > 0 THEN 'ok' ELSE 'failed' END AS status
FROM c LEFT JOIN found ON found.source_file = c.file_name AND found.job = c.job
