-- Clusters of facility names linked transitively by similar-name pairs (transitive closure of the pairs).
WITH RECURSIVE pairs AS (
  WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM health_survey),
  named AS (
    SELECT lower(regexp_replace(health_facility_name, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')) AS name,
           source_file, line_no, source_file || '#' || CAST(line_no AS VARCHAR) AS label
    FROM lines WHERE health_facility_name IS NOT NULL
  ), names AS (
    SELECT name, min((source_file, line_no)) AS first, list_sort(list(label)) AS lines,
           list_distinct(list_filter(regexp_split_to_array(name, '[\s\x{00a0}]+'), lambda w: w <> '')) AS words
    FROM named GROUP BY name
  ), pairs AS (
    SELECT a.name AS na, b.name AS nb, a.first AS fa, b.first AS fb, a.lines AS la, b.lines AS lb,
           len(list_intersect(a.words, b.words)) AS shared, len(a.words) AS ca, len(b.words) AS cb
    FROM names a JOIN names b ON a.name < b.name
  )
  SELECT CASE WHEN fa <= fb THEN na ELSE nb END AS name_1,
         CASE WHEN fa <= fb THEN nb ELSE na END AS name_2,
         CAST(shared AS DOUBLE) / greatest(ca, cb) AS score,
         CASE WHEN fa <= fb THEN la ELSE lb END AS lines_1,
         CASE WHEN fa <= fb THEN lb ELSE la END AS lines_2
  FROM pairs
  WHERE shared > 1 AND shared >= 0.8 * least(ca, cb)
), edges AS (
  SELECT name_1 AS u, name_2 AS v FROM pairs UNION SELECT name_2, name_1 FROM pairs
), reach(name, other) AS (
  SELECT DISTINCT u, u FROM edges
  UNION
  SELECT r.name, e.v FROM reach r JOIN edges e ON r.other = e.u
)
SELECT name, min(other) AS cluster, CAST(count(DISTINCT other) AS BIGINT) AS size
FROM reach GROUP BY name
