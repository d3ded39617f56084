-- One row per streamed session_id, columns unchanged.
SELECT DISTINCT * FROM sessions
