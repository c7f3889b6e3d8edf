-- Stake and leg count per team, role and outcome over legs that name a team.
WITH bets AS (SELECT DISTINCT * FROM wagers),
legs AS (
  SELECT home.id AS team_id, 'HOME' AS visitingCondition, outcome, stake FROM bets
  UNION ALL
  SELECT away.id, 'AWAY', outcome, stake FROM bets)
SELECT team_id, visitingCondition, outcome, count(*) AS legs,
       coalesce(sum(stake), 0.0) AS total_stake
FROM legs WHERE team_id IS NOT NULL GROUP BY ALL
