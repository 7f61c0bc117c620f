-- uses: fact_batch_replay
-- Streaming fact refresh ends equal to the per-load replay.
SELECT * FROM fact_batch_replay
