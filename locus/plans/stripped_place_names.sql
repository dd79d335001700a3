-- Distinct trimmed subcounty and parish names of enrolment lines with qualifiers stripped.
WITH names AS (
  SELECT DISTINCT 'subcounty' AS level, regexp_replace(subcounty, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') AS name FROM enrolment_primary WHERE subcounty IS NOT NULL
  UNION SELECT DISTINCT 'parish', regexp_replace(parish, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') FROM enrolment_primary WHERE parish IS NOT NULL
), sub AS (
  SELECT level, name, replace(replace(replace(replace(replace(replace(name, ' TC', ' Town Council'), ' tc', ' Town Council'), ' Tc', ' Town Council'), 'TC ', 'Town Council '), 'tc ', 'Town Council '), 'Tc ', 'Town Council ') AS s FROM names WHERE level = 'subcounty'
)
SELECT level, name, CASE
    WHEN suffix(s, ' Subcounty') THEN regexp_replace(left(s, length(s) - 10), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')
    WHEN prefix(s, ' Subcounty') THEN regexp_replace(substr(s, 11), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')
    WHEN suffix(s, ' subcounty') THEN regexp_replace(left(s, length(s) - 10), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')
    WHEN prefix(s, ' subcounty') THEN regexp_replace(substr(s, 11), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')
    WHEN suffix(s, ' Sub County') THEN regexp_replace(left(s, length(s) - 11), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')
    WHEN prefix(s, ' Sub County') THEN regexp_replace(substr(s, 12), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')
    WHEN suffix(s, ' sub county') THEN regexp_replace(left(s, length(s) - 11), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')
    WHEN prefix(s, ' sub county') THEN regexp_replace(substr(s, 12), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')
    WHEN suffix(s, ' SC') THEN regexp_replace(left(s, length(s) - 3), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')
    WHEN prefix(s, ' SC') THEN regexp_replace(substr(s, 4), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')
    WHEN suffix(s, ' sc') THEN regexp_replace(left(s, length(s) - 3), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')
    WHEN prefix(s, ' sc') THEN regexp_replace(substr(s, 4), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')
    WHEN suffix(s, 'SC ') THEN regexp_replace(left(s, length(s) - 3), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')
    WHEN prefix(s, 'SC ') THEN regexp_replace(substr(s, 4), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')
    WHEN suffix(s, 'sc ') THEN regexp_replace(left(s, length(s) - 3), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')
    WHEN prefix(s, 'sc ') THEN regexp_replace(substr(s, 4), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')
    ELSE s END AS stripped FROM sub
UNION ALL
SELECT level, name, CASE WHEN suffix(name, ' Parish') THEN regexp_replace(left(name, length(name) - 7), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') WHEN suffix(name, ' parish') THEN regexp_replace(left(name, length(name) - 7), '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g') ELSE name END FROM names WHERE level = 'parish'
