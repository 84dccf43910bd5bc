-- Stored cells after applying the whole mutation log.
WITH v AS (
  SELECT DISTINCT table_name, row_key, family, qualifier, 'put' AS op, value, version_time AS ts, 0 AS m,
         NULL::BIGINT AS put_id FROM store_cells
  UNION ALL
  SELECT table_name, row_key, family, qualifier, op, value, written_at, 1, put_id FROM cell_puts)
SELECT table_name, row_key, family, qualifier, value FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                               ORDER BY ts DESC, m DESC, put_id DESC NULLS LAST) AS rn FROM v)
WHERE rn = 1 AND op <> 'delete'
