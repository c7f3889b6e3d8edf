-- The ten teams with the largest stake over both roles.
WITH bets AS (SELECT DISTINCT * FROM wagers),
legs AS (
  SELECT home.id AS team_id, stake FROM bets UNION ALL SELECT away.id, stake FROM bets),
totals AS (
  SELECT team_id, coalesce(sum(stake), 0.0) AS total_stake, count(*) AS legs
  FROM legs WHERE team_id IS NOT NULL GROUP BY team_id)
SELECT CAST(row_number() OVER (ORDER BY total_stake DESC, team_id) AS INTEGER) AS rank,
       team_id, total_stake, legs
FROM totals ORDER BY total_stake DESC, team_id LIMIT 10
