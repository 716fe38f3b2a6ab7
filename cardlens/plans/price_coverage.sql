-- price_coverage: what the job of the same name returns, stated in DuckDB SQL.
WITH totals AS (
    SELECT count(*) FILTER (WHERE NOT (prices.usd IS NOT NULL OR prices.usd_foil IS NOT NULL OR prices.usd_etched IS NOT NULL OR prices.eur IS NOT NULL OR prices.eur_foil IS NOT NULL OR prices.tix IS NOT NULL)) AS all_null_rows,
           count(*) FILTER (WHERE prices.usd IS NOT NULL OR prices.usd_foil IS NOT NULL OR prices.usd_etched IS NOT NULL OR prices.eur IS NOT NULL OR prices.eur_foil IS NOT NULL OR prices.tix IS NOT NULL) AS any_rows
    FROM cards
)
SELECT 'usd' AS field, CAST((SELECT count(*) FROM cards WHERE prices.usd IS NULL) AS BIGINT) AS null_count,
       CASE WHEN any_rows > 0 THEN 100.0 * (SELECT count(*) FROM cards WHERE prices.usd IS NOT NULL) / any_rows END AS pct_valid,
       CAST(all_null_rows AS BIGINT) AS all_null_rows
FROM totals
UNION ALL
SELECT 'usd_foil' AS field, CAST((SELECT count(*) FROM cards WHERE prices.usd_foil IS NULL) AS BIGINT) AS null_count,
       CASE WHEN any_rows > 0 THEN 100.0 * (SELECT count(*) FROM cards WHERE prices.usd_foil IS NOT NULL) / any_rows END AS pct_valid,
       CAST(all_null_rows AS BIGINT) AS all_null_rows
FROM totals
UNION ALL
SELECT 'usd_etched' AS field, CAST((SELECT count(*) FROM cards WHERE prices.usd_etched IS NULL) AS BIGINT) AS null_count,
       CASE WHEN any_rows > 0 THEN 100.0 * (SELECT count(*) FROM cards WHERE prices.usd_etched IS NOT NULL) / any_rows END AS pct_valid,
       CAST(all_null_rows AS BIGINT) AS all_null_rows
FROM totals
UNION ALL
SELECT 'eur' AS field, CAST((SELECT count(*) FROM cards WHERE prices.eur IS NULL) AS BIGINT) AS null_count,
       CASE WHEN any_rows > 0 THEN 100.0 * (SELECT count(*) FROM cards WHERE prices.eur IS NOT NULL) / any_rows END AS pct_valid,
       CAST(all_null_rows AS BIGINT) AS all_null_rows
FROM totals
UNION ALL
SELECT 'eur_foil' AS field, CAST((SELECT count(*) FROM cards WHERE prices.eur_foil IS NULL) AS BIGINT) AS null_count,
       CASE WHEN any_rows > 0 THEN 100.0 * (SELECT count(*) FROM cards WHERE prices.eur_foil IS NOT NULL) / any_rows END AS pct_valid,
       CAST(all_null_rows AS BIGINT) AS all_null_rows
FROM totals
UNION ALL
SELECT 'tix' AS field, CAST((SELECT count(*) FROM cards WHERE prices.tix IS NULL) AS BIGINT) AS null_count,
       CASE WHEN any_rows > 0 THEN 100.0 * (SELECT count(*) FROM cards WHERE prices.tix IS NOT NULL) / any_rows END AS pct_valid,
       CAST(all_null_rows AS BIGINT) AS all_null_rows
FROM totals
