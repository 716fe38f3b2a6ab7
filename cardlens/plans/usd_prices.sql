-- usd_prices: what the job of the same name returns, stated in DuckDB SQL.
WITH parsed AS (
    SELECT id,
           CASE WHEN regexp_full_match(regexp_replace(prices.usd, '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(prices.usd, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS usd
    FROM cards
)
SELECT id, usd FROM parsed WHERE usd IS NOT NULL
