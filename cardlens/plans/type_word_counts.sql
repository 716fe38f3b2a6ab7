-- type_word_counts: what the job of the same name returns, stated in DuckDB SQL.
WITH creatures AS (
    SELECT * FROM cards WHERE contains(lower(type_line), 'creature')
),
counts AS (
    SELECT w AS word, count(*) AS count
    FROM (SELECT unnest(regexp_extract_all(type_line, '[A-Za-z]+')) AS w FROM creatures)
    GROUP BY w
)
SELECT word, CAST(count AS BIGINT) AS count,
       CAST(row_number() OVER (ORDER BY count DESC, word) - 1 AS INTEGER) AS rank
FROM counts
