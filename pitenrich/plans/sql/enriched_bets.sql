-- Enriched bets: every bet occurrence with both teams as they stood when the
-- bet was placed (last version by (ts, seq) with ts <= the bet's ts); bets
-- missing either team are dropped. Brute force over all earlier versions.
WITH bets AS (
  SELECT id, seq, any_value(stake) AS stake, any_value(outcome) AS outcome,
         any_value(home) AS home, any_value(away) AS away, any_value(ts) AS ts
  FROM wagers GROUP BY id, seq),
legs AS (
  SELECT id, seq, ts, 'HOME' AS role, home.id AS pid FROM bets
  UNION ALL
  SELECT id, seq, ts, 'AWAY' AS role, away.id AS pid FROM bets),
ranked AS (
  SELECT l.id, l.seq, l.role, v.name, v.players,
         v.stats.scored AS scored, v.stats.yellows AS yellows,
         row_number() OVER (PARTITION BY l.id, l.seq, l.role ORDER BY v.ts DESC, v.seq DESC) AS rn
  FROM legs l JOIN team_versions v ON v.id = l.pid AND v.ts <= l.ts),
best AS (SELECT * FROM ranked WHERE rn = 1)
SELECT b.id, b.seq, b.stake, b.outcome,
       b.home.id AS home_id, h.name AS home_name, h.players AS home_players,
       h.scored AS home_scored, h.yellows AS home_yellows,
       b.away.id AS away_id, a.name AS away_name, a.players AS away_players,
       a.scored AS away_scored, a.yellows AS away_yellows
FROM bets b
JOIN best h ON h.id = b.id AND h.seq = b.seq AND h.role = 'HOME'
JOIN best a ON a.id = b.id AND a.seq = b.seq AND a.role = 'AWAY'
