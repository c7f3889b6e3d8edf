-- Each team's versions and the legs naming it, numbered in one order.
WITH bets AS (SELECT DISTINCT * FROM wagers),
v AS (SELECT DISTINCT id, ts, seq FROM team_versions WHERE id IS NOT NULL),
rows AS (
  SELECT id AS team_id, 'UPDATE' AS kind, ts, seq, CAST(NULL AS VARCHAR) AS bet_id,
         CAST(NULL AS VARCHAR) AS visitingCondition, 0 AS k, 0 AS r FROM v
  UNION ALL
  SELECT home.id, 'LEG', ts, seq, id, 'HOME', 1, 0 FROM bets WHERE home.id IS NOT NULL
  UNION ALL
  SELECT away.id, 'LEG', ts, seq, id, 'AWAY', 1, 1 FROM bets WHERE away.id IS NOT NULL)
SELECT team_id, row_number() OVER (PARTITION BY team_id ORDER BY ts, k, seq, r) AS pos,
       kind, ts, seq, bet_id, visitingCondition
FROM rows
