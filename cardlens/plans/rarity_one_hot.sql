-- rarity_one_hot: what the job of the same name returns, stated in DuckDB SQL.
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
idx AS (
    SELECT rarity, CAST(row_number() OVER (ORDER BY count(*) DESC, rarity) - 1 AS INTEGER) AS i
    FROM eligible WHERE rarity IS NOT NULL GROUP BY rarity
)
SELECT e.id, e.rarity, CAST(coalesce(idx.i, (SELECT count(*) FROM idx)) AS INTEGER) AS rarity_index,
       CAST((SELECT count(*) FROM idx) + 1 AS INTEGER) AS width
FROM eligible e LEFT JOIN idx ON e.rarity = idx.rarity
