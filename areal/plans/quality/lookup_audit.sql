WITH listed AS (
    SELECT DISTINCT * FROM (SELECT nhd_name, unnest(spellings) AS spelling FROM neighborhoods)
    WHERE spelling IS NOT NULL
), folded AS (
    SELECT finding, entry,
           translate(regexp_replace(label, '^[[:space:]]+|[[:space:]]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS subject
    FROM (SELECT 'similar_names' AS finding, nhd_name AS label, nhd_name AS entry FROM neighborhoods
          UNION ALL
          SELECT 'offense_conflict', code, mapped_to FROM code_lists WHERE list_name = 'offense')
)
SELECT finding, subject, count(DISTINCT entry) AS entry_count
FROM folded GROUP BY ALL HAVING entry_count > 1
UNION ALL
SELECT 'ambiguous_spelling', spelling, count(*) FROM listed GROUP BY spelling HAVING count(*) > 1
UNION ALL
SELECT 'spelling_is_name', spelling, count(*)
FROM listed
WHERE spelling IN (SELECT nhd_name FROM neighborhoods)
GROUP BY spelling
HAVING NOT bool_or(nhd_name = spelling)
UNION ALL
SELECT 'not_in_sheet', nhd_name, 1
FROM neighborhoods ANTI JOIN neighborhood_sheet USING (nhd_name)
WHERE land_use = 'residential'
UNION ALL
SELECT 'stale_sheet_name', nhd_name, 1
FROM neighborhood_sheet ANTI JOIN neighborhoods USING (nhd_name)
