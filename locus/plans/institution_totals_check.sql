-- Institution count totals against the sum of government, private and community counts.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM institution_counts),
sums AS (
  SELECT source_file, line_no, total,
         coalesce(government, 0) + coalesce(private, 0) + coalesce(community, 0) AS expected
  FROM lines WHERE total IS NOT NULL
)
SELECT source_file, line_no, total,
       CAST(expected AS BIGINT) AS expected,
       CAST(total - expected AS BIGINT) AS difference,
       abs(total - expected) <= greatest(0.01, 0.01 * abs(total)) AS passed
FROM sums
