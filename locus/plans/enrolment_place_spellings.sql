-- District, subcounty and parish of enrolment lines: trimmed, camel case, town councils spelled out.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM enrolment_primary)
SELECT source_file, line_no,
  replace(array_to_string(list_transform(list_filter(regexp_split_to_array(district, '[\s\x{00a0}]+'), lambda w: w <> ''), lambda w: CASE WHEN length(w) <= 3 AND regexp_full_match(w, '[^\p{Ll}\p{Lt}]*\p{Lu}[^\p{Ll}\p{Lt}]*') THEN w ELSE upper(w[1]) || lower(w[2:]) END), ' '), 'Towncouncil', 'Town Council') AS district,
  replace(array_to_string(list_transform(list_filter(regexp_split_to_array(subcounty, '[\s\x{00a0}]+'), lambda w: w <> ''), lambda w: CASE WHEN length(w) <= 3 AND regexp_full_match(w, '[^\p{Ll}\p{Lt}]*\p{Lu}[^\p{Ll}\p{Lt}]*') THEN w ELSE upper(w[1]) || lower(w[2:]) END), ' '), 'Towncouncil', 'Town Council') AS subcounty,
  replace(array_to_string(list_transform(list_filter(regexp_split_to_array(parish, '[\s\x{00a0}]+'), lambda w: w <> ''), lambda w: CASE WHEN length(w) <= 3 AND regexp_full_match(w, '[^\p{Ll}\p{Lt}]*\p{Lu}[^\p{Ll}\p{Lt}]*') THEN w ELSE upper(w[1]) || lower(w[2:]) END), ' '), 'Towncouncil', 'Town Council') AS parish
FROM lines
