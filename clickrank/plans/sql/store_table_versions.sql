-- Every publishing run with its table version, if it committed, and the distinct cells it wrote.
WITH cells AS (SELECT run_id, count(*) AS n FROM (SELECT DISTINCT run_id, row_key, family, qualifier FROM publish_cells) GROUP BY run_id)
SELECT run_id, table_name,
       CASE WHEN committed_at IS NOT NULL
            THEN row_number() OVER (PARTITION BY table_name, committed_at IS NULL ORDER BY committed_at, run_id) END AS version,
       started_at, committed_at, coalesce(n, 0) AS cell_count, error
FROM publish_runs LEFT JOIN cells USING (run_id)
