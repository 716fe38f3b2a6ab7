-- power_toughness_values: what the job of the same name returns, stated in DuckDB SQL.
WITH vals AS (
    SELECT 'power' AS "column", power AS raw FROM cards WHERE power IS NOT NULL
    UNION ALL
    SELECT 'toughness' AS "column", toughness AS raw FROM cards WHERE toughness IS NOT NULL
)
SELECT "column", raw,
       CASE WHEN regexp_full_match(raw, '[0-9]+') THEN TRY_CAST(raw AS INTEGER) END AS parsed,
       CAST(count(*) AS BIGINT) AS rows
FROM vals
GROUP BY "column", raw
