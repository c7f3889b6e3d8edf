-- Unmatched legs per ten-minute window of bet time and reason.
WITH bets AS (SELECT DISTINCT * FROM wagers),
legs AS (
  SELECT id AS betId, seq, home.id AS participantId, ts FROM bets
  UNION ALL
  SELECT id, seq, away.id, ts FROM bets),
u AS (
  SELECT l.ts,
         CASE WHEN l.participantId IS NULL THEN 'no_team_id'
              WHEN NOT EXISTS (SELECT 1 FROM team_versions v WHERE v.id = l.participantId) THEN 'unknown_team'
              ELSE 'before_first_version' END AS reason
  FROM legs l
  WHERE NOT EXISTS (SELECT 1 FROM team_versions v WHERE v.id = l.participantId AND v.ts <= l.ts))
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, ts) + INTERVAL 10 MINUTE AS window_end,
       reason, count(*) AS legs
FROM u GROUP BY ALL
