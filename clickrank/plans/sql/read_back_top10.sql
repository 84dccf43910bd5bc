-- Published top10 cells turned back into ranking rows.
WITH v AS (
  SELECT DISTINCT table_name, row_key, family, qualifier, 'put' AS op, value, version_time AS ts, 0 AS m,
         NULL::BIGINT AS put_id FROM store_cells
  UNION ALL
  SELECT table_name, row_key, family, qualifier, op, value, written_at, 1, put_id FROM cell_puts),
s AS (
  SELECT table_name, row_key, family, qualifier, value FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                 ORDER BY ts DESC, m DESC, put_id DESC NULLS LAST) AS rn FROM v)
  WHERE rn = 1 AND op <> 'delete'),
t AS (
  SELECT * FROM s WHERE table_name = 'top10' AND family = 'top10_category'
    AND regexp_full_match(row_key, 'row_key_top[0-9]+'))
SELECT row_key, TRY_CAST(substr(row_key, 12) AS BIGINT) AS rank,
       max(value) FILTER (WHERE qualifier = 'category_id') AS category_id,
       max(CASE WHEN qualifier = 'viewCount' AND regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS BIGINT) END) AS view_count,
       max(CASE WHEN qualifier = 'cartCount' AND regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS BIGINT) END) AS cart_count,
       max(CASE WHEN qualifier = 'purchaseCount' AND regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS BIGINT) END) AS purchase_count
FROM t GROUP BY row_key
