-- name_pair_counts: what the job of the same name returns, stated in DuckDB SQL.
WITH eligible AS (
    SELECT *,
           CASE WHEN regexp_full_match(regexp_replace(prices.eur, '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(prices.eur, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
    FROM cards
    WHERE prices.eur IS NOT NULL AND digital = false AND contains(type_line, 'Creature') AND card_faces IS NULL
),
test AS (
    SELECT * FROM eligible
    WHERE price IS NOT NULL AND ('0x' || substr(md5('84:' || id), 1, 8))::UBIGINT / 4294967296.0 >= 0.8
)
SELECT name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) * count(*) AS BIGINT) AS pairs
FROM test
WHERE name IS NOT NULL
GROUP BY name
