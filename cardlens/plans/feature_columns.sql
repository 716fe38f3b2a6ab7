-- feature_columns: what the job of the same name returns, stated in DuckDB SQL.
WITH eligible AS (
    SELECT *,
           CASE WHEN regexp_full_match(regexp_replace(prices.eur, '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(prices.eur, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(power, '[0-9]+') THEN TRY_CAST(power AS INTEGER) END AS power_int,
           CASE WHEN regexp_full_match(toughness, '[0-9]+') THEN TRY_CAST(toughness AS INTEGER) END AS toughness_int,
           regexp_extract_all(type_line, '[A-Za-z]+') AS tokens
    FROM cards
    WHERE prices.eur IS NOT NULL AND digital = false AND contains(type_line, 'Creature') AND card_faces IS NULL
),
means AS (
    SELECT avg(cmc) FILTER (WHERE NOT isnan(cmc)) AS cmc_mean,
           CAST(trunc(avg(power_int)) AS INTEGER) AS power_fill,
           CAST(trunc(avg(toughness_int)) AS INTEGER) AS toughness_fill
    FROM eligible
),
kw AS (
    SELECT keyword, CAST(row_number() OVER (ORDER BY n DESC, keyword) - 1 AS INTEGER) AS rank
    FROM (SELECT k AS keyword, count(*) AS n FROM (SELECT unnest(keywords) AS k FROM eligible)
          WHERE k IS NOT NULL GROUP BY k)
    ORDER BY rank LIMIT 50
),
tt AS (
    SELECT token, CAST(row_number() OVER (ORDER BY n DESC, token) - 1 AS INTEGER) AS rank
    FROM (SELECT w AS token, count(*) AS n FROM (SELECT unnest(tokens) AS w FROM eligible) GROUP BY w)
    ORDER BY rank LIMIT 120
),
ra AS (
    SELECT rarity, CAST(row_number() OVER (ORDER BY n DESC, rarity) - 1 AS INTEGER) AS rank
    FROM (SELECT rarity, count(*) AS n FROM eligible WHERE rarity IS NOT NULL GROUP BY rarity)
),
sizes AS (
    SELECT (SELECT count(*) FROM ra) AS nr, (SELECT count(*) FROM kw) AS nk, (SELECT count(*) FROM tt) AS nt
),
slots AS (
    SELECT 0 AS slot, 'cmc' AS "column", 'numeric' AS family, CAST(NULL AS VARCHAR) AS source
    UNION ALL SELECT 1, 'power', 'numeric', NULL
    UNION ALL SELECT 2, 'toughness', 'numeric', NULL
    UNION ALL SELECT 3, 'edhrec_rank', 'numeric', NULL
    UNION ALL SELECT 4 + rank, 'rarity_' || rarity, 'rarity', rarity FROM ra
    UNION ALL SELECT 4 + nr, 'rarity__other', 'rarity', NULL FROM sizes
    UNION ALL SELECT 5 + nr, 'is_colorless', 'colorless', NULL FROM sizes
    UNION ALL SELECT 6 + nr + i, 'color_' || c, 'color', c FROM sizes, (VALUES (0, 'W'), (1, 'U'), (2, 'B'), (3, 'R'), (4, 'G')) AS c(i, c)
    UNION ALL SELECT 11 + nr + i, 'identity_' || c, 'identity', c FROM sizes, (VALUES (0, 'W'), (1, 'U'), (2, 'B'), (3, 'R'), (4, 'G')) AS c(i, c)
    UNION ALL SELECT 16 + nr + rank, 'keyword_' || keyword, 'keyword', keyword FROM sizes, kw
    UNION ALL SELECT 16 + nr + nk + rank, 'types_' || token, 'type', token FROM sizes, tt
    UNION ALL SELECT 16 + nr + nk + nt + i, 'legality_' || f, 'legality', f FROM sizes, (VALUES (0, 'core'), (1, 'frontier'), (2, 'heritage'), (3, 'eternal'), (4, 'relic'), (5, 'common_cup'), (6, 'duel'), (7, 'brawl_cup'), (8, 'oldschool'), (9, 'casual')) AS f(i, f)
)
SELECT CAST(slot AS INTEGER) AS slot, "column", family, source FROM slots
