-- price_fields: what the job of the same name returns, stated in DuckDB SQL.
SELECT id, prices.usd AS usd, prices.usd_foil AS usd_foil, prices.usd_etched AS usd_etched, prices.eur AS eur, prices.eur_foil AS eur_foil, prices.tix AS tix
FROM cards
