-- type_flags: what the job of the same name returns, stated in DuckDB SQL.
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
toks AS (SELECT id, regexp_extract_all(type_line, '[A-Za-z]+') AS t FROM eligible),
counts AS (SELECT w AS token, count(*) AS count FROM (SELECT unnest(t) AS w FROM toks) GROUP BY w),
vocab AS (
    SELECT token, CAST(row_number() OVER (ORDER BY count DESC, token) - 1 AS INTEGER) AS rank
    FROM counts ORDER BY count DESC, token LIMIT 120
)
SELECT k.id, v.token, v.rank, coalesce(list_contains(k.t, v.token), false) AS present
FROM toks k CROSS JOIN vocab v
