-- Stake and legs priced against each team version (matched legs only).
WITH bets AS (SELECT DISTINCT * FROM wagers),
legs AS (
  SELECT id AS betId, seq, 'HOME' AS role, home.id AS participantId, ts, stake FROM bets
  UNION ALL
  SELECT id, seq, 'AWAY', away.id, ts, stake FROM bets),
ranked AS (
  SELECT l.participantId, l.stake, v.seq AS vseq,
         row_number() OVER (PARTITION BY l.betId, l.seq, l.role ORDER BY v.ts DESC, v.seq DESC) AS rn
  FROM legs l JOIN team_versions v ON v.id = l.participantId AND v.ts <= l.ts)
SELECT participantId AS team_id, vseq AS version_seq, count(*) AS legs,
       coalesce(sum(stake), 0.0) AS total_stake
FROM ranked WHERE rn = 1 GROUP BY ALL
