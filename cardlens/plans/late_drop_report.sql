-- late_drop_report: what the job of the same name returns, stated in DuckDB SQL.
WITH lines AS (
    SELECT DISTINCT drop_id, line_no, timezone('UTC', fetched_at) AS fetched_at FROM card_drops
),
drops AS (
    SELECT drop_id, min(fetched_at) AS fetched_at, count(*) AS lines FROM lines GROUP BY drop_id
),
marked AS (
    SELECT *, max(fetched_at) OVER (ORDER BY drop_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM drops
)
SELECT drop_id, fetched_at, newest_before,
       CAST(epoch(newest_before) - epoch(fetched_at) AS BIGINT) AS lag_seconds,
       CAST(lines AS BIGINT) AS lines
FROM marked
WHERE newest_before > fetched_at
