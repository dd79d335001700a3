-- School survey places with level words deleted everywhere.
SELECT record_id,
  regexp_replace(regexp_replace(coalesce(array_to_string(list_transform(list_filter(regexp_split_to_array(district_name, '[\s\x{00a0}]+'), lambda w: w <> ''), lambda w: CASE WHEN length(w) <= 3 AND regexp_full_match(w, '[^\p{Ll}\p{Lt}]*\p{Lu}[^\p{Ll}\p{Lt}]*') THEN w ELSE upper(w[1]) || lower(w[2:]) END), ' '), ''), '[\s\x{00a0}]+', ' ', 'g'), '^ | $', '', 'g') AS district,
  regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(coalesce(array_to_string(list_transform(list_filter(regexp_split_to_array(sub_county, '[\s\x{00a0}]+'), lambda w: w <> ''), lambda w: CASE WHEN length(w) <= 3 AND regexp_full_match(w, '[^\p{Ll}\p{Lt}]*\p{Lu}[^\p{Ll}\p{Lt}]*') THEN w ELSE upper(w[1]) || lower(w[2:]) END), ' '), ''), ' Subcounty', ''), ' subcounty', ''), ' Sub County', ''), ' sub county', ''), ' TC', ''), ' tc', ''), 'TC ', ''), 'tc ', ''), 'Tc', ''), ' SC', ''), ' sc', ''), 'SC ', ''), 'sc ', ''), 'Sc', ''), 'Subcounty ', ''), 'subcounty ', ''), 'Sub County ', ''), 'sub county ', ''), 'TC', ''), 'tc', ''), 'SC', ''), 'sc', ''), '[\s\x{00a0}]+', ' ', 'g'), '^ | $', '', 'g') AS subcounty,
  regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(coalesce(array_to_string(list_transform(list_filter(regexp_split_to_array(parish, '[\s\x{00a0}]+'), lambda w: w <> ''), lambda w: CASE WHEN length(w) <= 3 AND regexp_full_match(w, '[^\p{Ll}\p{Lt}]*\p{Lu}[^\p{Ll}\p{Lt}]*') THEN w ELSE upper(w[1]) || lower(w[2:]) END), ' '), ''), ' Parish', ''), ' parish', ''), 'Parish ', ''), 'parish ', ''), 'Parish', ''), 'parish', ''), '[\s\x{00a0}]+', ' ', 'g'), '^ | $', '', 'g') AS parish,
  regexp_replace(regexp_replace(replace(replace(replace(replace(replace(replace(coalesce(array_to_string(list_transform(list_filter(regexp_split_to_array(village, '[\s\x{00a0}]+'), lambda w: w <> ''), lambda w: CASE WHEN length(w) <= 3 AND regexp_full_match(w, '[^\p{Ll}\p{Lt}]*\p{Lu}[^\p{Ll}\p{Lt}]*') THEN w ELSE upper(w[1]) || lower(w[2:]) END), ' '), ''), ' Village', ''), ' village', ''), 'Village ', ''), 'village ', ''), 'Village', ''), 'village', ''), '[\s\x{00a0}]+', ' ', 'g'), '^ | $', '', 'g') AS village
FROM school_survey
