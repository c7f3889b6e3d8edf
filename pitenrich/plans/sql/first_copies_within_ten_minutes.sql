-- Bet messages kept after dropping copies that follow an identical value on
-- the same topic by at most ten minutes of producer time.
WITH m AS (SELECT * FROM wager_messages WHERE value IS NOT NULL),
r AS (SELECT *, lag("timestamp") OVER (PARTITION BY topic, value
                                        ORDER BY "timestamp", "partition", "offset") AS prev FROM m)
SELECT topic, "partition", "offset", "timestamp", value
FROM r WHERE prev IS NULL OR "timestamp" - prev > INTERVAL 10 MINUTE
