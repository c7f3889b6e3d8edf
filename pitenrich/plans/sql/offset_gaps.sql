-- Offset range, message count and missing offsets per topic and partition.
WITH m AS (SELECT topic, "partition", "offset" FROM wager_messages
           UNION ALL SELECT topic, "partition", "offset" FROM team_messages)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS messages, max("offset") - min("offset") + 1 - count(*) AS missing
FROM m GROUP BY topic, "partition"
