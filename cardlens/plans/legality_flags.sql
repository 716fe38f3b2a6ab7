-- legality_flags: what the job of the same name returns, stated in DuckDB SQL.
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
flags AS (SELECT id, unnest([{'format': 'core', 'position': 0, 'is_legal': coalesce(legalities.core = 'legal', false)}, {'format': 'frontier', 'position': 1, 'is_legal': coalesce(legalities.frontier = 'legal', false)}, {'format': 'heritage', 'position': 2, 'is_legal': coalesce(legalities.heritage = 'legal', false)}, {'format': 'eternal', 'position': 3, 'is_legal': coalesce(legalities.eternal = 'legal', false)}, {'format': 'relic', 'position': 4, 'is_legal': coalesce(legalities.relic = 'legal', false)}, {'format': 'common_cup', 'position': 5, 'is_legal': coalesce(legalities.common_cup = 'legal', false)}, {'format': 'duel', 'position': 6, 'is_legal': coalesce(legalities.duel = 'legal', false)}, {'format': 'brawl_cup', 'position': 7, 'is_legal': coalesce(legalities.brawl_cup = 'legal', false)}, {'format': 'oldschool', 'position': 8, 'is_legal': coalesce(legalities.oldschool = 'legal', false)}, {'format': 'casual', 'position': 9, 'is_legal': coalesce(legalities.casual = 'legal', false)}]) AS f FROM eligible)
SELECT id, f.format AS format, CAST(f.position AS INTEGER) AS position, f.is_legal AS is_legal
FROM flags
