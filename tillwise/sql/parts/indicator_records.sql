-- uses: indicator_documents
WITH months AS (
    SELECT d.file_name, d.landed_at, t.mk, t.mi, d.j -> t.mk AS mv
    FROM indicator_documents d, unnest(json_keys(d.j)) WITH ORDINALITY AS t(mk, mi)
    WHERE d.reason IS NULL
)
SELECT file_name, landed_at, mi, CAST(mk AS DATE) AS month,
       CASE WHEN json_type(mv -> 'consumer_confidence') = 'OBJECT'
            THEN nullif(TRY_CAST(mv -> 'consumer_confidence' ->> 'value' AS DOUBLE), 'NaN') END AS consumer_confidence,
       CASE WHEN json_type(mv -> 'unemployment_rate') = 'OBJECT'
            THEN nullif(TRY_CAST(mv -> 'unemployment_rate' ->> 'value' AS DOUBLE), 'NaN') END AS unemployment_rate,
       CASE WHEN json_type(mv -> 'inflation_rate') = 'OBJECT'
            THEN nullif(TRY_CAST(mv -> 'inflation_rate' ->> 'value' AS DOUBLE), 'NaN') END AS inflation_rate,
       CASE WHEN json_type(mv -> 'gdp_growth_rate') = 'OBJECT'
            THEN nullif(TRY_CAST(mv -> 'gdp_growth_rate' ->> 'value' AS DOUBLE), 'NaN') END AS gdp_growth_rate,
       CASE WHEN json_type(mv -> 'federal_funds_rate') = 'OBJECT'
            THEN nullif(TRY_CAST(mv -> 'federal_funds_rate' ->> 'value' AS DOUBLE), 'NaN') END AS federal_funds_rate,
       CASE WHEN json_type(mv -> 'retail_sales') = 'OBJECT'
            THEN nullif(TRY_CAST(mv -> 'retail_sales' ->> 'value' AS DOUBLE), 'NaN') END AS retail_sales
FROM months
