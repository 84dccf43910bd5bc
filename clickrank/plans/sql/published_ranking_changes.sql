-- Categories whose rank differs between a published version of the category ranking and the one before.
WITH versions AS (
  SELECT run_id, committed_at, row_number() OVER (ORDER BY committed_at, run_id) AS v FROM publish_runs
  WHERE table_name = 'top10' AND committed_at IS NOT NULL),
ranks AS (
  SELECT v, value AS category_id, min(regexp_extract(row_key, '([0-9]+)$', 1)::BIGINT) AS rank FROM versions JOIN publish_cells USING (run_id)
  WHERE family = 'top10_category' AND qualifier = 'category_id' AND regexp_full_match(row_key, 'row_key_top[0-9]+') GROUP BY ALL),
pairs AS (
  SELECT v, category_id, o.rank AS old_rank, n.rank AS new_rank
  FROM (SELECT v + 1 AS v, category_id, rank FROM ranks) o FULL JOIN ranks n USING (v, category_id))
SELECT run_id, committed_at, category_id, old_rank, new_rank,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left' WHEN new_rank < old_rank THEN 'up' ELSE 'down' END AS change
FROM pairs JOIN versions USING (v) WHERE v > 1 AND old_rank IS DISTINCT FROM new_rank
