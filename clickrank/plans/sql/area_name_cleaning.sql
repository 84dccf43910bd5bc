-- Raw area names with their default and literal cleaning.
SELECT address_name, replace(address_name, chr(160), '') AS cleaned,
       replace(address_name, chr(160) || '+', '') AS as_written, count(*) AS rows
FROM behavior_log WHERE address_name IS NOT NULL GROUP BY address_name
