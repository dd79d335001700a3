-- The registry after upserting the school survey batch: stored rows whose key the batch lacks, plus the batch.
WITH named AS (
  SELECT
    coalesce(regexp_replace(trim(
      replace(replace(replace(replace(replace(replace(
        translate(regexp_replace(name_of_the_school, '^\s+|\s+$', '', 'g'), '—–−''‘’"“”`´.,;()[]{}', '---'),
        '&', 'and'), 'Sch ', 'School '), 'Prim ', 'Primary '), 'Sec ', 'Secondary '), 'Jr ', 'Junior '), 'Sr ', 'Senior ')
    ), '\s+', ' ', 'g'), 'unknown') AS norm_name,
    school_survey.*
  FROM school_survey
), keyed AS (
  SELECT
    regexp_replace(regexp_replace(strip_accents(lower(regexp_replace(norm_name, '^\s+|\s+$', '', 'g'))), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g')
    || '_' ||
    coalesce(regexp_replace(regexp_replace(strip_accents(lower(sub_county)), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g'), 'unknown')
    AS facility_id, named.*
  FROM named
),
batch AS (
  SELECT facility_id, district_name AS district, CAST(NULL AS VARCHAR) AS county, sub_county AS subcounty, parish, village,
    name_of_the_school AS school_name, school_type AS ownership, CAST(NULL AS VARCHAR) AS institution_type,
    CAST(NULL AS VARCHAR) AS thematic_area, geo_location_latitude AS latitude, geo_location_longitude AS longitude,
    CAST(NULL AS VARCHAR) AS location_code, 'batch' AS origin, record_id AS submission_id
  FROM keyed
)
SELECT facility_id, district, county, subcounty, parish, village, school_name, ownership, institution_type, thematic_area,
  latitude, longitude, location_code, 'stored' AS origin, CAST(NULL AS BIGINT) AS submission_id
FROM facility_registry WHERE facility_id NOT IN (SELECT facility_id FROM batch)
UNION ALL
SELECT * FROM batch
