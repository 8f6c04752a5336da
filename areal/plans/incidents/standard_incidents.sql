-- Every incident with its date, type and official name, and whether it counts.
SELECT i.*,
       CASE WHEN regexp_matches(occurred_date, '(^|/)0000') THEN NULL
            WHEN regexp_matches(occurred_date, '^\d{4}-\d\d-\d\d')
                THEN try_strptime(occurred_date[:10], '%Y-%m-%d')
            WHEN regexp_full_match(occurred_date, '\d\d/\d\d/\d{4}')
              OR regexp_full_match(
                     occurred_date, '\d\d?/\d\d?/\d{4} (0[1-9]|1[0-2])(:[0-5]\d){2} [AaPp][Mm]')
                THEN try_strptime(split_part(occurred_date, ' ', 1), '%m/%d/%Y')
       END::DATE AS occurred_on,
       coalesce((SELECT min(mapped_to) FROM code_lists
                 WHERE list_name = 'offense' AND code = i.ucr_category), 'other') AS crime_type,
       coalesce(fixes.official, i.neighborhood) AS official_name,
       is_unfounded IS DISTINCT FROM '1' AND is_crime IS DISTINCT FROM '0' AS counted
FROM incidents i
LEFT JOIN (SELECT spelling, min(nhd_name) AS official
           FROM (SELECT nhd_name, unnest(spellings) AS spelling FROM neighborhoods)
           GROUP BY spelling) fixes ON fixes.spelling = i.neighborhood
