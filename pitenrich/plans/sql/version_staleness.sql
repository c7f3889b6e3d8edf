-- Per team, how old the team version used by its matched legs was.
WITH bets AS (SELECT DISTINCT * FROM wagers),
legs AS (
  SELECT id AS betId, seq, 'HOME' AS role, home.id AS participantId, ts FROM bets
  UNION ALL
  SELECT id, seq, 'AWAY', away.id, ts FROM bets),
ranked AS (
  SELECT l.participantId, epoch_us(l.ts) - epoch_us(v.ts) AS age,
         row_number() OVER (PARTITION BY l.betId, l.seq, l.role ORDER BY v.ts DESC, v.seq DESC) AS rn
  FROM legs l JOIN team_versions v ON v.id = l.participantId AND v.ts <= l.ts)
SELECT participantId AS team_id, count(*) AS legs, avg(age) AS mean_age_us, max(age) AS max_age_us
FROM ranked WHERE rn = 1 GROUP BY participantId
