-- oracle_price_summary: what the job of the same name returns, stated in DuckDB SQL.
WITH parsed AS (
    SELECT oracle_id, name,
           CASE WHEN regexp_full_match(regexp_replace(prices.eur, '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(prices.eur, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
    FROM cards
)
SELECT oracle_id, min(name) AS name, CAST(count(*) AS BIGINT) AS printings,
       CAST(count(price) AS BIGINT) AS priced_printings,
       min(price) AS min_eur, avg(price) AS mean_eur, max(price) AS max_eur
FROM parsed
GROUP BY oracle_id
