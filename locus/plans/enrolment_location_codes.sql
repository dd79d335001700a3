-- Each primary enrolment line with the code of its deepest stored place (district, subcounty, parish).
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM enrolment_primary),
d AS (
  SELECT name, code, subcounties, row_number() OVER (ORDER BY code, id) AS dpos FROM area_tree
), s AS (
  SELECT d.name AS dname, d.dpos, unnest(d.subcounties) AS n, generate_subscripts(d.subcounties, 1) AS spos FROM d
), p AS (
  SELECT s.dname, s.n.name AS sname, s.dpos, s.spos, unnest(s.n.parishes) AS n, generate_subscripts(s.n.parishes, 1) AS ppos FROM s
), l1 AS (
  SELECT regexp_replace(name, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS k1, arg_max(code, [dpos]) AS c1 FROM d GROUP BY k1
), l2 AS (
  SELECT regexp_replace(dname, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS k1, (SELECT CASE WHEN suffix(s, ' Subcounty') THEN regexp_replace(left(s, length(s) - 10), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, ' Subcounty') THEN regexp_replace(substr(s, 11), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, ' subcounty') THEN regexp_replace(left(s, length(s) - 10), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, ' subcounty') THEN regexp_replace(substr(s, 11), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, ' Sub County') THEN regexp_replace(left(s, length(s) - 11), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, ' Sub County') THEN regexp_replace(substr(s, 12), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, ' sub county') THEN regexp_replace(left(s, length(s) - 11), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, ' sub county') THEN regexp_replace(substr(s, 12), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, ' SC') THEN regexp_replace(left(s, length(s) - 3), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, ' SC') THEN regexp_replace(substr(s, 4), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, ' sc') THEN regexp_replace(left(s, length(s) - 3), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, ' sc') THEN regexp_replace(substr(s, 4), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, 'SC ') THEN regexp_replace(left(s, length(s) - 3), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, 'SC ') THEN regexp_replace(substr(s, 4), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, 'sc ') THEN regexp_replace(left(s, length(s) - 3), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, 'sc ') THEN regexp_replace(substr(s, 4), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') ELSE s END FROM (SELECT replace(replace(replace(replace(replace(replace(regexp_replace(n.name, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g'), ' TC', ' Town Council'), ' tc', ' Town Council'), ' Tc', ' Town Council'), 'TC ', 'Town Council '), 'tc ', 'Town Council '), 'Tc ', 'Town Council ') AS s)) AS k2, arg_max(n.code, [dpos, spos]) AS c2 FROM s GROUP BY k1, k2
), l3 AS (
  SELECT regexp_replace(dname, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS k1, (SELECT CASE WHEN suffix(s, ' Subcounty') THEN regexp_replace(left(s, length(s) - 10), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, ' Subcounty') THEN regexp_replace(substr(s, 11), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, ' subcounty') THEN regexp_replace(left(s, length(s) - 10), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, ' subcounty') THEN regexp_replace(substr(s, 11), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, ' Sub County') THEN regexp_replace(left(s, length(s) - 11), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, ' Sub County') THEN regexp_replace(substr(s, 12), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, ' sub county') THEN regexp_replace(left(s, length(s) - 11), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, ' sub county') THEN regexp_replace(substr(s, 12), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, ' SC') THEN regexp_replace(left(s, length(s) - 3), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, ' SC') THEN regexp_replace(substr(s, 4), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, ' sc') THEN regexp_replace(left(s, length(s) - 3), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, ' sc') THEN regexp_replace(substr(s, 4), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, 'SC ') THEN regexp_replace(left(s, length(s) - 3), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, 'SC ') THEN regexp_replace(substr(s, 4), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, 'sc ') THEN regexp_replace(left(s, length(s) - 3), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, 'sc ') THEN regexp_replace(substr(s, 4), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') ELSE s END FROM (SELECT replace(replace(replace(replace(replace(replace(regexp_replace(sname, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g'), ' TC', ' Town Council'), ' tc', ' Town Council'), ' Tc', ' Town Council'), 'TC ', 'Town Council '), 'tc ', 'Town Council '), 'Tc ', 'Town Council ') AS s)) AS k2, (SELECT CASE WHEN suffix(s, ' Parish') OR suffix(s, ' parish') THEN regexp_replace(left(s, length(s) - 7), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') ELSE s END FROM (SELECT regexp_replace(n.name, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS s)) AS k3, arg_max(n.code, [dpos, spos, ppos]) AS c3
  FROM p GROUP BY k1, k2, k3
),
t AS (
  SELECT source_file, line_no,
    CASE WHEN NOT (district IS NULL OR lower(regexp_replace(district, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')) IN ('', 'nan')) THEN regexp_replace(district, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') END AS k1,
    CASE WHEN NOT (district IS NULL OR lower(regexp_replace(district, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')) IN ('', 'nan')) AND NOT (subcounty IS NULL OR lower(regexp_replace(subcounty, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')) IN ('', 'nan')) THEN (SELECT CASE WHEN suffix(s, ' Subcounty') THEN regexp_replace(left(s, length(s) - 10), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, ' Subcounty') THEN regexp_replace(substr(s, 11), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, ' subcounty') THEN regexp_replace(left(s, length(s) - 10), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, ' subcounty') THEN regexp_replace(substr(s, 11), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, ' Sub County') THEN regexp_replace(left(s, length(s) - 11), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, ' Sub County') THEN regexp_replace(substr(s, 12), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, ' sub county') THEN regexp_replace(left(s, length(s) - 11), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, ' sub county') THEN regexp_replace(substr(s, 12), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, ' SC') THEN regexp_replace(left(s, length(s) - 3), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, ' SC') THEN regexp_replace(substr(s, 4), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, ' sc') THEN regexp_replace(left(s, length(s) - 3), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, ' sc') THEN regexp_replace(substr(s, 4), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, 'SC ') THEN regexp_replace(left(s, length(s) - 3), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, 'SC ') THEN regexp_replace(substr(s, 4), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(s, 'sc ') THEN regexp_replace(left(s, length(s) - 3), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN prefix(s, 'sc ') THEN regexp_replace(substr(s, 4), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') ELSE s END FROM (SELECT replace(replace(replace(replace(replace(replace(regexp_replace(subcounty, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g'), ' TC', ' Town Council'), ' tc', ' Town Council'), ' Tc', ' Town Council'), 'TC ', 'Town Council '), 'tc ', 'Town Council '), 'Tc ', 'Town Council ') AS s)) END AS k2,
    CASE WHEN NOT (district IS NULL OR lower(regexp_replace(district, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')) IN ('', 'nan')) AND NOT (subcounty IS NULL OR lower(regexp_replace(subcounty, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')) IN ('', 'nan')) AND NOT (parish IS NULL OR lower(regexp_replace(parish, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')) IN ('', 'nan')) THEN (SELECT CASE WHEN suffix(s, ' Parish') OR suffix(s, ' parish') THEN regexp_replace(left(s, length(s) - 7), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') ELSE s END FROM (SELECT regexp_replace(parish, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS s)) END AS k3
  FROM lines
)
SELECT t.source_file, t.line_no, coalesce(c3, c2, c1, 'UG.UNK.UNK') AS location_code
FROM t
LEFT JOIN l1 ON l1.k1 = t.k1
LEFT JOIN l2 ON l2.k1 = t.k1 AND l2.k2 = t.k2
LEFT JOIN l3 ON l3.k1 = t.k1 AND l3.k2 = t.k2 AND l3.k3 = t.k3
