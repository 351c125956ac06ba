-- Distinct commands per action and hour of arrival.
SELECT action, date_trunc('hour', received_at) AS hour, count(DISTINCT seq) AS commands
FROM request_log GROUP BY 1, 2
