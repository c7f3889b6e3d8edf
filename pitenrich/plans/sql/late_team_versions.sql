-- Versions that landed after an earlier-landed version with a later ts.
WITH v AS (SELECT DISTINCT * FROM team_versions WHERE id IS NOT NULL),
m AS (
  SELECT id, seq, ts,
         max(ts) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS max_earlier_ts
  FROM v)
SELECT id, seq, ts, max_earlier_ts, epoch_us(max_earlier_ts) - epoch_us(ts) AS lateness_us
FROM m WHERE max_earlier_ts > ts
