-- School names of the survey in camel case (short upper-case abbreviations kept).
SELECT record_id, array_to_string(list_transform(list_filter(regexp_split_to_array(name_of_the_school, '[\s\x{00a0}]+'), lambda w: w <> ''), lambda w: CASE WHEN length(w) <= 3 AND regexp_full_match(w, '[^\p{Ll}\p{Lt}]*\p{Lu}[^\p{Ll}\p{Lt}]*') THEN w ELSE upper(w[1]) || lower(w[2:]) END), ' ') AS name
FROM school_survey
