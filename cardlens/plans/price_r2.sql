-- price_r2: what the job of the same name returns, stated in DuckDB SQL.
WITH eligible AS (
    SELECT *,
           CASE WHEN regexp_full_match(regexp_replace(prices.eur, '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(prices.eur, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(power, '[0-9]+') THEN TRY_CAST(power AS INTEGER) END AS power_int,
           CASE WHEN regexp_full_match(toughness, '[0-9]+') THEN TRY_CAST(toughness AS INTEGER) END AS toughness_int
    FROM cards
    WHERE prices.eur IS NOT NULL AND digital = false AND contains(type_line, 'Creature') AND card_faces IS NULL
),
labelled AS (
    SELECT *, ('0x' || substr(md5('84:' || id), 1, 8))::UBIGINT / 4294967296.0 AS bucket
    FROM eligible WHERE price IS NOT NULL
),
train AS (SELECT * FROM labelled WHERE bucket < 0.8),
test AS (SELECT * FROM labelled WHERE bucket >= 0.8),
rarity_means AS (SELECT rarity, avg(price) AS m FROM train GROUP BY rarity),
scored AS (
    SELECT t.*, coalesce(r.m, (SELECT avg(price) FROM train)) AS prediction
    FROM test t LEFT JOIN rarity_means r ON t.rarity IS NOT DISTINCT FROM r.rarity
)
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN var_pop(price) > 0
            THEN 1 - sum((price - prediction) * (price - prediction))
                     / sum((price - (SELECT avg(price) FROM scored)) * (price - (SELECT avg(price) FROM scored)))
       END AS r2
FROM scored
