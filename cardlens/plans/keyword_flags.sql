-- keyword_flags: what the job of the same name returns, stated in DuckDB SQL.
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
counts AS (
    SELECT k AS keyword, count(*) AS count
    FROM (SELECT unnest(keywords) AS k FROM eligible) WHERE k IS NOT NULL GROUP BY k
),
vocab AS (
    SELECT keyword, CAST(row_number() OVER (ORDER BY count DESC, keyword) - 1 AS INTEGER) AS rank
    FROM counts ORDER BY count DESC, keyword LIMIT 50
)
SELECT e.id, v.keyword, v.rank, coalesce(list_contains(e.keywords, v.keyword), false) AS present
FROM eligible e CROSS JOIN vocab v
