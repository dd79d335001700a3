-- Facility and officer columns of the health survey in camel case.
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM health_survey)
SELECT source_file, line_no,
  array_to_string(list_transform(list_filter(regexp_split_to_array(health_facility_name, '[\s\x{00a0}]+'), lambda w: w <> ''), lambda w: CASE WHEN length(w) <= 3 AND regexp_full_match(w, '[^\p{Ll}\p{Lt}]*\p{Lu}[^\p{Ll}\p{Lt}]*') THEN w ELSE upper(w[1]) || lower(w[2:]) END), ' ') AS health_facility_name,
  array_to_string(list_transform(list_filter(regexp_split_to_array(health_center_level, '[\s\x{00a0}]+'), lambda w: w <> ''), lambda w: CASE WHEN length(w) <= 3 AND regexp_full_match(w, '[^\p{Ll}\p{Lt}]*\p{Lu}[^\p{Ll}\p{Lt}]*') THEN w ELSE upper(w[1]) || lower(w[2:]) END), ' ') AS health_center_level,
  array_to_string(list_transform(list_filter(regexp_split_to_array(officer_in_charge, '[\s\x{00a0}]+'), lambda w: w <> ''), lambda w: CASE WHEN length(w) <= 3 AND regexp_full_match(w, '[^\p{Ll}\p{Lt}]*\p{Lu}[^\p{Ll}\p{Lt}]*') THEN w ELSE upper(w[1]) || lower(w[2:]) END), ' ') AS officer_in_charge,
  array_to_string(list_transform(list_filter(regexp_split_to_array(oic_phone_number, '[\s\x{00a0}]+'), lambda w: w <> ''), lambda w: CASE WHEN length(w) <= 3 AND regexp_full_match(w, '[^\p{Ll}\p{Lt}]*\p{Lu}[^\p{Ll}\p{Lt}]*') THEN w ELSE upper(w[1]) || lower(w[2:]) END), ' ') AS oic_phone_number,
  array_to_string(list_transform(list_filter(regexp_split_to_array(oic_email, '[\s\x{00a0}]+'), lambda w: w <> ''), lambda w: CASE WHEN length(w) <= 3 AND regexp_full_match(w, '[^\p{Ll}\p{Lt}]*\p{Lu}[^\p{Ll}\p{Lt}]*') THEN w ELSE upper(w[1]) || lower(w[2:]) END), ' ') AS oic_email,
  array_to_string(list_transform(list_filter(regexp_split_to_array(health_facility_photo, '[\s\x{00a0}]+'), lambda w: w <> ''), lambda w: CASE WHEN length(w) <= 3 AND regexp_full_match(w, '[^\p{Ll}\p{Lt}]*\p{Lu}[^\p{Ll}\p{Lt}]*') THEN w ELSE upper(w[1]) || lower(w[2:]) END), ' ') AS health_facility_photo
FROM lines
