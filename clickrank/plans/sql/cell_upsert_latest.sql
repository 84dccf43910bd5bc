-- Current value of every cell of the mutation log.
SELECT table_name, row_key, family, qualifier, value, written_at, put_id FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                               ORDER BY written_at DESC, put_id DESC) AS rn
  FROM cell_puts) WHERE rn = 1 AND op <> 'delete'
