-- Two legs per distinct bet occurrence, one per role.
WITH bets AS (SELECT DISTINCT * FROM wagers)
SELECT id AS betId, seq, 'HOME' AS visitingCondition, home.id AS participantId, ts, stake, outcome FROM bets
UNION ALL
SELECT id AS betId, seq, 'AWAY' AS visitingCondition, away.id AS participantId, ts, stake, outcome FROM bets
