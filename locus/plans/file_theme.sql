-- Thematic area of each delivered file with its winning keyword score.
WITH f AS (
  SELECT file_name, lower(file_name) AS n, array_to_string(list_transform(columns, lambda h: lower(h)), ' ') AS h
  FROM file_catalog
), byname AS (
  SELECT file_name, n, h,
    [CAST(contains(n,'health') AS INT)+CAST(contains(n,'medical') AS INT)+CAST(contains(n,'clinic') AS INT)+CAST(contains(n,'hospital') AS INT)+CAST(contains(n,'hc') AS INT)+CAST(contains(n,'facility') AS INT)+CAST(contains(n,'centre') AS INT)+CAST(contains(n,'center') AS INT),
     CAST(contains(n,'school') AS INT)+CAST(contains(n,'education') AS INT)+CAST(contains(n,'learning') AS INT)+CAST(contains(n,'university') AS INT)+CAST(contains(n,'college') AS INT),
     CAST(contains(n,'water') AS INT)+CAST(contains(n,'borehole') AS INT)+CAST(contains(n,'well') AS INT)+CAST(contains(n,'source') AS INT)+CAST(contains(n,'supply') AS INT),
     CAST(contains(n,'population') AS INT)+CAST(contains(n,'census') AS INT)+CAST(contains(n,'demographic') AS INT)+CAST(contains(n,'people') AS INT),
     CAST(contains(n,'market') AS INT)+CAST(contains(n,'business') AS INT)+CAST(contains(n,'economic') AS INT)+CAST(contains(n,'income') AS INT)+CAST(contains(n,'trade') AS INT),
     CAST(contains(n,'infrastructure') AS INT)+CAST(contains(n,'road') AS INT)+CAST(contains(n,'bridge') AS INT)+CAST(contains(n,'building') AS INT)] AS sn,
    [CAST(contains(h,'health') AS INT)+CAST(contains(h,'medical') AS INT)+CAST(contains(h,'clinic') AS INT)+CAST(contains(h,'hospital') AS INT)+CAST(contains(h,'hc') AS INT)+CAST(contains(h,'facility') AS INT)+CAST(contains(h,'centre') AS INT)+CAST(contains(h,'center') AS INT),
     CAST(contains(h,'school') AS INT)+CAST(contains(h,'education') AS INT)+CAST(contains(h,'learning') AS INT)+CAST(contains(h,'university') AS INT)+CAST(contains(h,'college') AS INT),
     CAST(contains(h,'water') AS INT)+CAST(contains(h,'borehole') AS INT)+CAST(contains(h,'well') AS INT)+CAST(contains(h,'source') AS INT)+CAST(contains(h,'supply') AS INT),
     CAST(contains(h,'population') AS INT)+CAST(contains(h,'census') AS INT)+CAST(contains(h,'demographic') AS INT)+CAST(contains(h,'people') AS INT),
     CAST(contains(h,'market') AS INT)+CAST(contains(h,'business') AS INT)+CAST(contains(h,'economic') AS INT)+CAST(contains(h,'income') AS INT)+CAST(contains(h,'trade') AS INT),
     CAST(contains(h,'infrastructure') AS INT)+CAST(contains(h,'road') AS INT)+CAST(contains(h,'bridge') AS INT)+CAST(contains(h,'building') AS INT)] AS sh
  FROM f
), chosen AS (
  SELECT file_name, CASE WHEN list_max(sn) > 0 THEN sn ELSE sh END AS s FROM byname
)
SELECT file_name,
  CASE WHEN list_max(s) = 0 THEN 'general'
       ELSE ['health', 'education', 'water', 'demographics', 'economic', 'infrastructure'][list_position(s, list_max(s))] END AS thematic_area,
  CAST(list_max(s) AS BIGINT) AS score
FROM chosen
