-- type_tokens: what the job of the same name returns, stated in DuckDB SQL.
WITH t AS (SELECT id, regexp_extract_all(type_line, '[A-Za-z]+') AS toks FROM cards)
SELECT id, CAST(i - 1 AS INTEGER) AS position, toks[i] AS token
FROM t, range(1, len(toks) + 1) AS r(i)
WHERE toks IS NOT NULL
