-- supported_vocabulary: what the job of the same name returns, stated in DuckDB SQL.
WITH creatures AS (
    SELECT * FROM cards WHERE contains(lower(type_line), 'creature')
),
counts AS (
    SELECT 'type_words' AS vocabulary, v AS value, count(*) AS count
    FROM (SELECT unnest(regexp_extract_all(type_line, '[A-Za-z]+')) AS v FROM creatures)
    GROUP BY v
    UNION ALL
    SELECT 'keywords' AS vocabulary, v AS value, count(*) AS count
    FROM (SELECT unnest(keywords) AS v FROM creatures)
    WHERE v IS NOT NULL
    GROUP BY v
)
SELECT vocabulary, value, CAST(count AS BIGINT) AS count,
       CAST(row_number() OVER (PARTITION BY vocabulary ORDER BY count DESC, value) - 1 AS INTEGER) AS rank
FROM counts
WHERE count >= 50
