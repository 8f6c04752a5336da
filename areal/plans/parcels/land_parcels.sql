-- The land records cleaned and named. Amounts are also given in whole millionths, to round exactly.
WITH stripped AS (
    SELECT *, [nullif(nullif(regexp_replace(t, '^[[:space:]]+|[[:space:]]+$', '', 'g'), ''), 'nan')
               FOR t IN [handle, nbrhd, ward, vacantland, asmtland, asmttotal]] AS texts
    FROM land_records
), typed AS (
    SELECT *, regexp_replace(texts[2], '\.0$', '') AS code,
           [CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 THEN (try_cast(t AS DECIMAL(28, 6)) * 1000000)::HUGEINT END
            FOR t IN texts[5:6]] AS amounts
    FROM stripped
)
SELECT texts[1] AS parcel_id, siteaddr AS address, code, n.nhd_name,
       regexp_replace(texts[3], '\.0$', '') AS ward, vacantland, texts[4] AS is_vacant,
       coalesce(texts[4] IN ('Y', 'y'), false) AS vacant, zoning,
       amounts[1] AS appraised_millionths, amounts[2] AS assessed_millionths,
       amounts[1] / 1000000 AS appraised_value, amounts[2] / 1000000 AS assessed_value
FROM typed
LEFT JOIN neighborhoods n ON n.nhd_num = code AND n.land_use = 'residential'
