-- Distinct node names per level of the stored tree ranked in code-point order.
WITH nodes AS (
WITH d AS (
  SELECT id, name, code, subcounties, row_number() OVER (ORDER BY code, id) AS position FROM area_tree
), s AS (
  SELECT d.name AS dname, d.code AS pcode, unnest(d.subcounties) AS n, generate_subscripts(d.subcounties, 1) AS position
  FROM d
), p AS (
  SELECT s.dname, s.n.name AS sname, s.n.code AS pcode, unnest(s.n.parishes) AS n, generate_subscripts(s.n.parishes, 1) AS position
  FROM s
), v AS (
  SELECT p.dname, p.sname, p.n.name AS pname, p.n.code AS pcode, unnest(p.n.villages) AS n, generate_subscripts(p.n.villages, 1) AS position
  FROM p
)
SELECT CAST(1 AS BIGINT) AS level, id, name, code, CAST(NULL AS VARCHAR) AS parent_code, CAST(position AS BIGINT) AS position,
       name AS district, CAST(NULL AS VARCHAR) AS subcounty, CAST(NULL AS VARCHAR) AS parish, CAST(NULL AS VARCHAR) AS village
FROM d
UNION ALL
SELECT 2, n.id, n.name, n.code, pcode, position, dname, n.name, NULL, NULL FROM s
UNION ALL
SELECT 3, n.id, n.name, n.code, pcode, position, dname, sname, n.name, NULL FROM p
UNION ALL
SELECT 4, n.id, n.name, n.code, pcode, position, dname, sname, pname, n.name FROM v
), names AS (
  SELECT DISTINCT ['district', 'subcounty', 'parish', 'village'][level] AS level, name FROM nodes
)
SELECT level, name, CAST(row_number() OVER (PARTITION BY level ORDER BY name) AS BIGINT) AS rank FROM names
