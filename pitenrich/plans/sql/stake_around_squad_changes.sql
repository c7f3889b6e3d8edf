-- Bets and stake on a team's matches in the day before and the day after each change of its squad.
WITH bets AS (SELECT DISTINCT * FROM wagers),
sides AS (
  SELECT seq, home.id AS team, ts, stake FROM bets WHERE home.id IS NOT NULL
  UNION
  SELECT seq, away.id, ts, stake FROM bets WHERE away.id IS NOT NULL),
versions AS (SELECT DISTINCT id, seq, ts, players FROM team_versions WHERE id IS NOT NULL),
squads AS (
  SELECT id, seq, ts, list_sort(list_distinct(coalesce(players, []))) AS squad,
         row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS n
  FROM versions),
changes AS (
  SELECT s.id, s.seq, s.ts FROM squads s JOIN squads p ON p.id = s.id AND p.n = s.n - 1 WHERE s.squad <> p.squad)
SELECT c.id, c.seq, c.ts,
       count(CASE WHEN b.ts < c.ts THEN 1 END) AS bets_before,
       coalesce(sum(CASE WHEN b.ts < c.ts THEN b.stake END), 0.0) AS stake_before,
       count(CASE WHEN b.ts >= c.ts THEN 1 END) AS bets_after,
       coalesce(sum(CASE WHEN b.ts >= c.ts THEN b.stake END), 0.0) AS stake_after
FROM changes c LEFT JOIN sides b
  ON b.team = c.id AND b.ts >= c.ts - INTERVAL 24 HOUR AND b.ts < c.ts + INTERVAL 24 HOUR
GROUP BY c.id, c.seq, c.ts
