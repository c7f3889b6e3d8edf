-- Stake on the matches of each player while in the squad that was current when the bet was placed.
WITH bets AS (SELECT DISTINCT * FROM wagers),
legs AS (
  SELECT seq, 'HOME' AS role, home.id AS team, ts, stake, outcome = '2' AS against FROM bets
  UNION ALL
  SELECT seq, 'AWAY', away.id, ts, stake, outcome = '1' FROM bets),
ranked AS (
  SELECT l.*, v.players, row_number() OVER (PARTITION BY l.seq, l.role ORDER BY v.ts DESC, v.seq DESC) AS rn
  FROM legs l JOIN team_versions v ON v.id = l.team AND v.ts <= l.ts),
listed AS (SELECT team, stake, against, unnest(list_distinct(players)) AS player FROM ranked WHERE rn = 1)
SELECT player, team AS team_id, count(*) AS legs, coalesce(sum(stake), 0.0) AS stake,
       coalesce(sum(CASE WHEN against THEN stake END), 0.0) AS stake_against
FROM listed WHERE player IS NOT NULL GROUP BY player, team
