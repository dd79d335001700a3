-- Primary or secondary school level of each delivered file.
SELECT file_name,
  CASE WHEN contains(lower(file_name), 'primary') THEN 'Primary'
       WHEN contains(lower(file_name), 'secondary') THEN 'Secondary'
       WHEN len(list_filter(columns, lambda h: regexp_full_match(lower(h), 'p[0-9]+'))) > 0 THEN 'Primary'
       WHEN len(list_filter(columns, lambda h: regexp_full_match(lower(h), 's[0-9]+'))) > 0 THEN 'Secondary'
       ELSE 'Unknown' END AS institution_type
FROM file_catalog
