-- Event counts by cleaned area and event type with subtotals.
SELECT replace(address_name, chr(160), '') AS area, event_type,
       grouping(replace(address_name, chr(160), '')) = 1 AS all_areas,
       grouping(event_type) = 1 AS all_types, count(*) AS events
FROM behavior_log GROUP BY CUBE (replace(address_name, chr(160), ''), event_type)
