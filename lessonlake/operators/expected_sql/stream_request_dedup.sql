-- The command log with every command once.
SELECT DISTINCT seq, received_at, action FROM request_log
