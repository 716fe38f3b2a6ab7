-- keyword_price_lift: what the job of the same name returns, stated in DuckDB SQL.
WITH eligible AS (
    SELECT *,
           CASE WHEN regexp_full_match(regexp_replace(prices.eur, '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(prices.eur, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
    FROM cards
    WHERE prices.eur IS NOT NULL AND digital = false AND contains(type_line, 'Creature') AND card_faces IS NULL
),
counts AS (
    SELECT k AS keyword, count(*) AS n FROM (SELECT unnest(keywords) AS k FROM eligible)
    WHERE k IS NOT NULL GROUP BY k
),
vocab AS (
    SELECT keyword, CAST(row_number() OVER (ORDER BY n DESC, keyword) - 1 AS INTEGER) AS rank
    FROM counts ORDER BY n DESC, keyword LIMIT 50
),
priced AS (SELECT * FROM eligible WHERE price IS NOT NULL),
stats AS (
    SELECT v.keyword, v.rank,
           count(*) FILTER (WHERE list_contains(p.keywords, v.keyword)) AS with_n,
           avg(p.price) FILTER (WHERE list_contains(p.keywords, v.keyword)) AS mean_with,
           avg(p.price) FILTER (WHERE NOT coalesce(list_contains(p.keywords, v.keyword), false)) AS mean_without
    FROM vocab v CROSS JOIN priced p
    GROUP BY v.keyword, v.rank
)
SELECT keyword, rank, CAST(with_n AS BIGINT) AS cards_with, mean_with, mean_without,
       mean_with - mean_without AS lift
FROM stats
WHERE with_n > 0
