-- Every leg with the team version current at the bet's time, flattened.
WITH bets AS (SELECT DISTINCT * FROM wagers),
legs AS (
  SELECT id AS betId, seq, 'HOME' AS visitingCondition, home.id AS participantId, ts, stake, outcome FROM bets
  UNION ALL
  SELECT id, seq, 'AWAY', away.id, ts, stake, outcome FROM bets),
ranked AS (
  SELECT l.betId, l.seq, l.visitingCondition, v.name, v.players, v.stats, v.ts AS vts, v.seq AS vseq,
         row_number() OVER (PARTITION BY l.betId, l.seq, l.visitingCondition ORDER BY v.ts DESC, v.seq DESC) AS rn
  FROM legs l JOIN team_versions v ON v.id = l.participantId AND v.ts <= l.ts)
SELECT l.betId, l.seq, l.visitingCondition, l.participantId, l.stake, l.outcome,
       r.vseq IS NOT NULL AS matched, r.name, r.players, r.stats.scored AS scored,
       r.stats.yellows AS yellows, r.vts AS version_ts, r.vseq AS version_seq
FROM legs l LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r
  ON r.betId = l.betId AND r.seq = l.seq AND r.visitingCondition = l.visitingCondition
