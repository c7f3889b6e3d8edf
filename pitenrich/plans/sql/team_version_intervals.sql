-- Validity interval of each distinct team version.
WITH v AS (SELECT DISTINCT * FROM team_versions WHERE id IS NOT NULL)
SELECT id, seq, ts AS valid_from,
       lead(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS valid_to,
       lead(ts) OVER (PARTITION BY id ORDER BY ts, seq) IS NULL AS is_current
FROM v
