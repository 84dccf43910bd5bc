-- Longest stretches of time in which a store cell held one value.
WITH v AS (
  SELECT DISTINCT table_name, row_key, family, qualifier, 'put' AS op, value, version_time AS ts, 0 AS m, NULL::BIGINT AS put_id FROM store_cells
  UNION ALL
  SELECT table_name, row_key, family, qualifier, op, value, written_at, 1, put_id FROM cell_puts),
states AS (
  SELECT table_name, row_key, family, qualifier, ts, op <> 'delete' AS present, CASE WHEN op <> 'delete' THEN value END AS value FROM v
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier, ts ORDER BY m DESC, put_id DESC NULLS LAST) = 1),
marked AS (
  SELECT *, lag((present, value)) OVER cell IS DISTINCT FROM (present, value) AS changed FROM states
  WINDOW cell AS (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts)),
stretches AS (
  SELECT *, lead(ts) OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts) AS valid_to FROM marked WHERE changed)
SELECT table_name, row_key, family, qualifier, ts AS valid_from, valid_to, value FROM stretches WHERE present
