-- Distinct cleaned subcounties, years and levels in each institution count delivery.
SELECT source_file,
  CAST(count(DISTINCT replace(array_to_string(list_transform(list_filter(regexp_split_to_array(subcounty, '[\s\x{00a0}]+'), lambda w: w <> ''), lambda w: CASE WHEN length(w) <= 3 AND regexp_full_match(w, '[^\p{Ll}\p{Lt}]*\p{Lu}[^\p{Ll}\p{Lt}]*') THEN w ELSE upper(w[1]) || lower(w[2:]) END), ' '), 'Towncouncil', 'Town Council')) AS BIGINT) AS subcounties,
  CAST(count(DISTINCT year) AS BIGINT) AS years,
  CAST(count(DISTINCT level) AS BIGINT) AS levels
FROM institution_counts
GROUP BY source_file
