-- Per primary enrolment delivery: rows read, distinct lines, distinct raw school keys.
SELECT source_file,
       CAST(count(*) AS BIGINT) AS rows_in,
       CAST(count(DISTINCT line_no) AS BIGINT) AS lines,
       CAST(count(DISTINCT concat_ws(chr(1), district, county, subcounty, parish, school_name, ownership))
            FILTER (WHERE district IS NOT NULL AND county IS NOT NULL AND subcounty IS NOT NULL
                      AND parish IS NOT NULL AND school_name IS NOT NULL AND ownership IS NOT NULL) AS BIGINT) AS schools
FROM enrolment_primary
GROUP BY source_file
