-- Legs with no team version at or before the bet's time, with the reason.
WITH bets AS (SELECT DISTINCT * FROM wagers),
legs AS (
  SELECT id AS betId, seq, 'HOME' AS visitingCondition, home.id AS participantId, ts FROM bets
  UNION ALL
  SELECT id, seq, 'AWAY', away.id, ts FROM bets)
SELECT l.betId, l.seq, l.visitingCondition, l.participantId, l.ts,
       CASE WHEN l.participantId IS NULL THEN 'no_team_id'
            WHEN NOT EXISTS (SELECT 1 FROM team_versions v WHERE v.id = l.participantId) THEN 'unknown_team'
            ELSE 'before_first_version' END AS reason
FROM legs l
WHERE NOT EXISTS (SELECT 1 FROM team_versions v WHERE v.id = l.participantId AND v.ts <= l.ts)
