-- Which teams listed each player, over what span and in how many versions.
WITH v AS (SELECT DISTINCT * FROM team_versions WHERE id IS NOT NULL),
l AS (SELECT DISTINCT id, seq, ts, unnest(players) AS player FROM v)
SELECT player, id AS team_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS versions
FROM l WHERE player IS NOT NULL GROUP BY player, id
