-- card_sample: what the job of the same name returns, stated in DuckDB SQL.
SELECT id, name, type_line, rarity, prices
FROM cards
ORDER BY md5('0:' || id), id
LIMIT 10
