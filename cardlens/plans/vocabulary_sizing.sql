-- vocabulary_sizing: what the job of the same name returns, stated in DuckDB SQL.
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
),
names AS (SELECT * FROM (VALUES ('type_words'), ('keywords')) AS t(vocabulary))
SELECT n.vocabulary,
       CAST(count(c.value) AS BIGINT) AS "distinct",
       CAST(count(c.value) FILTER (WHERE c.count >= 50) AS BIGINT) AS supported,
       CAST(coalesce(max(c.count), 0) AS BIGINT) AS max_count
FROM names n LEFT JOIN counts c ON c.vocabulary = n.vocabulary
GROUP BY n.vocabulary
