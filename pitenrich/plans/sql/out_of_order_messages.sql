-- Messages whose producer timestamp is older than an earlier offset's in the same partition.
WITH m AS (SELECT topic, "partition", "offset", "timestamp" FROM wager_messages
           UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM team_messages),
r AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM m)
SELECT topic, "partition", "offset", "timestamp", epoch_us(before) - epoch_us("timestamp") AS lag_us
FROM r WHERE before > "timestamp"
