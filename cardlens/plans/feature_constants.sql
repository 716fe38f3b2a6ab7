-- feature_constants: what the job of the same name returns, stated in DuckDB SQL.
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
kw AS (SELECT k AS value, count(*) AS n FROM (SELECT unnest(keywords) AS k FROM eligible) WHERE k IS NOT NULL GROUP BY k),
tt AS (SELECT w AS value, count(*) AS n FROM (SELECT unnest(regexp_extract_all(type_line, '[A-Za-z]+')) AS w FROM eligible) GROUP BY w),
ra AS (SELECT rarity AS value, count(*) AS n FROM eligible WHERE rarity IS NOT NULL GROUP BY rarity),
ranked AS (
    SELECT 'keyword' AS kind, value, n, row_number() OVER (ORDER BY n DESC, value) - 1 AS position FROM kw
    UNION ALL
    SELECT 'type_token', value, n, row_number() OVER (ORDER BY n DESC, value) - 1 FROM tt
    UNION ALL
    SELECT 'rarity', value, n, row_number() OVER (ORDER BY n DESC, value) - 1 FROM ra
)
SELECT 'cmc_mean' AS kind, 0 AS position, CAST(NULL AS VARCHAR) AS value,
       (SELECT avg(cmc) FROM eligible WHERE NOT isnan(cmc)) AS number
UNION ALL
SELECT 'power_fill', 0, NULL, CAST(trunc((SELECT avg(power_int) FROM eligible)) AS DOUBLE)
UNION ALL
SELECT 'toughness_fill', 0, NULL, CAST(trunc((SELECT avg(toughness_int) FROM eligible)) AS DOUBLE)
UNION ALL
SELECT kind, CAST(position AS INTEGER), value, CAST(n AS DOUBLE) FROM ranked
WHERE (kind = 'keyword' AND position < 50) OR (kind = 'type_token' AND position < 120) OR kind = 'rarity'
