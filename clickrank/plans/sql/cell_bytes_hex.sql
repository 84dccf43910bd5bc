-- UTF-8 bytes of each put's row key and value as hex.
SELECT put_id, hex(encode(row_key)) AS row_key_hex, hex(encode(value)) AS value_hex
FROM cell_puts WHERE op = 'put'
