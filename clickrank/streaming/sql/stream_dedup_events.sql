-- Each distinct event row once.
SELECT DISTINCT * FROM behavior_log
