-- oracle_catalog: what the job of the same name returns, stated in DuckDB SQL.
SELECT *
FROM cards
QUALIFY row_number() OVER (PARTITION BY oracle_id ORDER BY released_at DESC NULLS LAST, id) = 1
