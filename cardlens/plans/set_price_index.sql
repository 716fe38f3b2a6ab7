-- set_price_index: what the job of the same name returns, stated in DuckDB SQL.
WITH parsed AS (
    SELECT set_code,
           CASE WHEN regexp_full_match(released_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(released_at AS DATE) IS NOT NULL
                THEN substr(released_at, 1, 7) END AS month,
           CASE WHEN regexp_full_match(regexp_replace(prices.eur, '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(prices.eur, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
    FROM cards
)
SELECT set_code, month, CAST(count(price) AS BIGINT) AS priced, median(price) AS median_eur
FROM parsed
GROUP BY set_code, month
