-- Matched legs whose as-of version differs from the team's latest version.
WITH bets AS (SELECT DISTINCT * FROM wagers),
legs AS (
  SELECT id AS betId, seq, 'HOME' AS visitingCondition, home.id AS participantId, ts FROM bets
  UNION ALL
  SELECT id, seq, 'AWAY', away.id, ts FROM bets),
ranked AS (
  SELECT l.*, v.name, v.players, v.stats, v.seq AS vseq,
         row_number() OVER (PARTITION BY l.betId, l.seq, l.visitingCondition ORDER BY v.ts DESC, v.seq DESC) AS rn
  FROM legs l JOIN team_versions v ON v.id = l.participantId AND v.ts <= l.ts),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) AS rn
                 FROM team_versions WHERE id IS NOT NULL) WHERE rn = 1)
SELECT r.betId, r.seq, r.visitingCondition, r.participantId, r.vseq AS asof_seq, t.seq AS latest_seq,
       NOT (r.name IS NOT DISTINCT FROM t.name AND r.players IS NOT DISTINCT FROM t.players
            AND r.stats.scored IS NOT DISTINCT FROM t.stats.scored
            AND r.stats.yellows IS NOT DISTINCT FROM t.stats.yellows) AS fields_differ
FROM ranked r JOIN latest t ON t.id = r.participantId
WHERE r.rn = 1 AND r.vseq <> t.seq
