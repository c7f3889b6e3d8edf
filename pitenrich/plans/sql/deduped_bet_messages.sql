-- One bet message per topic and identical value: the first by (timestamp, partition, offset).
SELECT topic, "partition", "offset", "timestamp", value
FROM (SELECT *, row_number() OVER (PARTITION BY topic, value ORDER BY "timestamp", "partition", "offset") AS rn
      FROM wager_messages WHERE value IS NOT NULL)
WHERE rn = 1
