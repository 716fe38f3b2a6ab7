-- legality_status_counts: what the job of the same name returns, stated in DuckDB SQL.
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
pairs AS (SELECT unnest([{'format': 'core', 'status': legalities.core}, {'format': 'frontier', 'status': legalities.frontier}, {'format': 'heritage', 'status': legalities.heritage}, {'format': 'eternal', 'status': legalities.eternal}, {'format': 'relic', 'status': legalities.relic}, {'format': 'common_cup', 'status': legalities.common_cup}, {'format': 'duel', 'status': legalities.duel}, {'format': 'brawl_cup', 'status': legalities.brawl_cup}, {'format': 'oldschool', 'status': legalities.oldschool}, {'format': 'casual', 'status': legalities.casual}]) AS p FROM eligible)
SELECT p.format AS format, p.status AS status, CAST(count(*) AS BIGINT) AS cards,
       coalesce(p.status = 'legal', false) AS legal_flag
FROM pairs
GROUP BY p.format, p.status
