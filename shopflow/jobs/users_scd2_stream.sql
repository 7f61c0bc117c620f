-- uses: users_history_replay
-- Streaming user history ends equal to the per-load replay.
SELECT * FROM users_history_replay
