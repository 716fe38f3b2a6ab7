-- color_flags: what the job of the same name returns, stated in DuckDB SQL.
WITH eligible AS (
    SELECT *,
           CASE WHEN regexp_full_match(regexp_replace(prices.eur, '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(prices.eur, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(power, '[0-9]+') THEN TRY_CAST(power AS INTEGER) END AS power_int,
           CASE WHEN regexp_full_match(toughness, '[0-9]+') THEN TRY_CAST(toughness AS INTEGER) END AS toughness_int
    FROM cards
    WHERE prices.eur IS NOT NULL AND digital = false AND contains(type_line, 'Creature') AND card_faces IS NULL
)
SELECT id,
       coalesce(list_contains(colors, 'W'), false) AS color_W,
       coalesce(list_contains(colors, 'U'), false) AS color_U,
       coalesce(list_contains(colors, 'B'), false) AS color_B,
       coalesce(list_contains(colors, 'R'), false) AS color_R,
       coalesce(list_contains(colors, 'G'), false) AS color_G,
       coalesce(list_contains(color_identity, 'W'), false) AS identity_W,
       coalesce(list_contains(color_identity, 'U'), false) AS identity_U,
       coalesce(list_contains(color_identity, 'B'), false) AS identity_B,
       coalesce(list_contains(color_identity, 'R'), false) AS identity_R,
       coalesce(list_contains(color_identity, 'G'), false) AS identity_G,
       NOT (coalesce(list_contains(colors, 'W'), false) OR coalesce(list_contains(colors, 'U'), false) OR coalesce(list_contains(colors, 'B'), false) OR coalesce(list_contains(colors, 'R'), false) OR coalesce(list_contains(colors, 'G'), false)) AS is_colorless
FROM eligible
