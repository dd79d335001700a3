-- How many school survey batch rows update stored facilities and how many are new.
WITH named AS (
  SELECT
    coalesce(regexp_replace(trim(
      replace(replace(replace(replace(replace(replace(
        translate(regexp_replace(name_of_the_school, '^\s+|\s+$', '', 'g'), '—–−''‘’"“”`´.,;()[]{}', '---'),
        '&', 'and'), 'Sch ', 'School '), 'Prim ', 'Primary '), 'Sec ', 'Secondary '), 'Jr ', 'Junior '), 'Sr ', 'Senior ')
    ), '\s+', ' ', 'g'), 'unknown') AS norm_name,
    sub_county
  FROM school_survey
), keyed AS (
  SELECT
    regexp_replace(regexp_replace(strip_accents(lower(regexp_replace(norm_name, '^\s+|\s+$', '', 'g'))), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g')
    || '_' ||
    coalesce(regexp_replace(regexp_replace(strip_accents(lower(sub_county)), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g'), 'unknown')
    AS facility_id
  FROM named
)
SELECT CAST(count(*) AS BIGINT) AS batch_rows,
  CAST(count(*) FILTER (WHERE facility_id IN (SELECT facility_id FROM facility_registry)) AS BIGINT) AS updated_rows,
  CAST(count(*) FILTER (WHERE facility_id NOT IN (SELECT facility_id FROM facility_registry)) AS BIGINT) AS new_rows
FROM keyed
