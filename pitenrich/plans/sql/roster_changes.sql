-- Players added to or removed from each squad between consecutive versions.
WITH v AS (SELECT DISTINCT * FROM team_versions WHERE id IS NOT NULL),
p AS (
  SELECT id, seq, ts, players, lag(players) OVER w AS prev_players, row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY id ORDER BY ts, seq)),
cur AS (SELECT id, seq, ts, unnest(coalesce(players, [])) AS player FROM p WHERE rn > 1),
prev AS (SELECT id, seq, ts, unnest(coalesce(prev_players, [])) AS player FROM p WHERE rn > 1),
c AS (SELECT DISTINCT * FROM cur WHERE player IS NOT NULL),
q AS (SELECT DISTINCT * FROM prev WHERE player IS NOT NULL)
SELECT id, seq, ts, player, 'added' AS change FROM (SELECT * FROM c EXCEPT SELECT * FROM q)
UNION ALL
SELECT id, seq, ts, player, 'removed' AS change FROM (SELECT * FROM q EXCEPT SELECT * FROM c)
