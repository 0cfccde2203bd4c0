-- Latest delivery of every session.
SELECT * FROM app_sessions
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC) = 1
