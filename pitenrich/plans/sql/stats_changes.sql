-- Change in season figures between consecutive versions of each team.
WITH v AS (SELECT DISTINCT * FROM team_versions WHERE id IS NOT NULL),
p AS (
  SELECT id, seq, ts, stats,
         lag(seq) OVER w AS prev_seq, lag(stats) OVER w AS prev_stats,
         row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
SELECT id, seq, ts, prev_seq,
       CAST(stats.scored AS BIGINT) - CAST(prev_stats.scored AS BIGINT) AS delta_scored,
       CAST(stats.yellows AS BIGINT) - CAST(prev_stats.yellows AS BIGINT) AS delta_yellows
FROM p WHERE rn > 1
