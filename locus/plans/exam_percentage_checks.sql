-- Percentage-like exam values checked to be numbers between 0 and 100.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM exam_results),
nums AS (
  SELECT source_file, line_no, 'year' AS column_name, CAST(year AS DOUBLE) AS v FROM lines
  UNION ALL SELECT source_file, line_no, 'candidates', CAST(candidates AS DOUBLE) FROM lines
  UNION ALL SELECT source_file, line_no, 'div_1', CAST(div_1 AS DOUBLE) FROM lines
  UNION ALL SELECT source_file, line_no, 'div_2', CAST(div_2 AS DOUBLE) FROM lines
  UNION ALL SELECT source_file, line_no, 'div_3', CAST(div_3 AS DOUBLE) FROM lines
  UNION ALL SELECT source_file, line_no, 'div_4', CAST(div_4 AS DOUBLE) FROM lines
  UNION ALL SELECT source_file, line_no, 'div_u', CAST(div_u AS DOUBLE) FROM lines
  UNION ALL SELECT source_file, line_no, 'div_x', CAST(div_x AS DOUBLE) FROM lines
), firsts AS (
  SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY source_file, line_no) AS rn
  FROM nums WHERE v IS NOT NULL AND NOT isnan(v)
), picked AS (
  SELECT column_name FROM firsts WHERE rn <= 10
  GROUP BY column_name HAVING count(*) FILTER (WHERE v BETWEEN 0 AND 100) >= 0.8 * count(*)
), cells AS (
  SELECT source_file, line_no, 'pass_rate' AS column_name, pass_rate AS t, NULL::DOUBLE AS v FROM lines WHERE pass_rate IS NOT NULL
  UNION ALL SELECT source_file, line_no, 'division_1_percent', NULL, division_1_percent FROM lines
    WHERE division_1_percent IS NOT NULL AND NOT isnan(division_1_percent)
  UNION ALL SELECT n.source_file, n.line_no, n.column_name, NULL, n.v FROM nums n JOIN picked USING (column_name)
    WHERE n.v IS NOT NULL AND NOT isnan(n.v)
)
SELECT source_file, line_no, column_name,
  CASE WHEN t IS NOT NULL AND NOT regexp_full_match(t, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN 'invalid_format'
       WHEN coalesce(v, TRY_CAST(trim(t) AS DOUBLE)) BETWEEN 0 AND 100 THEN 'valid'
       ELSE 'out_of_range' END AS status
FROM cells
