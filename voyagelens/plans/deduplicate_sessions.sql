-- One row per session_id (copies are identical).
SELECT DISTINCT * FROM sessions
