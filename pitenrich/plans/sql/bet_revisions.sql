-- Every record that was right for a bet at some time after it landed: at each moment when a team version
-- that applies to the bet had landed, the last version of each side by time; only changes are kept.
WITH bets AS (SELECT DISTINCT * FROM bet_feed),
teams AS (SELECT DISTINCT * FROM team_feed WHERE id IS NOT NULL),
moments AS (
  SELECT seq, seq AS known_seq FROM bets
  UNION
  SELECT b.seq, v.seq FROM bets b JOIN teams v ON v.id = b.home.id AND v.ts <= b.ts AND v.seq > b.seq
  UNION
  SELECT b.seq, v.seq FROM bets b JOIN teams v ON v.id = b.away.id AND v.ts <= b.ts AND v.seq > b.seq),
home_ranked AS (
  SELECT m.seq, m.known_seq, v.seq AS vseq, row_number() OVER (PARTITION BY m.seq, m.known_seq ORDER BY v.ts DESC, v.seq DESC) AS rn
  FROM moments m JOIN bets b ON b.seq = m.seq JOIN teams v ON v.id = b.home.id AND v.ts <= b.ts AND v.seq <= m.known_seq),
away_ranked AS (
  SELECT m.seq, m.known_seq, v.seq AS vseq, row_number() OVER (PARTITION BY m.seq, m.known_seq ORDER BY v.ts DESC, v.seq DESC) AS rn
  FROM moments m JOIN bets b ON b.seq = m.seq JOIN teams v ON v.id = b.away.id AND v.ts <= b.ts AND v.seq <= m.known_seq),
records AS (
  SELECT b.id, m.seq, m.known_seq, b.stake, b.outcome,
         b.home.id AS home_id, h.name AS home_name, h.players AS home_players, h.stats.scored AS home_scored, h.stats.yellows AS home_yellows,
         b.away.id AS away_id, a.name AS away_name, a.players AS away_players, a.stats.scored AS away_scored, a.stats.yellows AS away_yellows
  FROM moments m JOIN bets b ON b.seq = m.seq
  LEFT JOIN (SELECT * FROM home_ranked WHERE rn = 1) hr ON hr.seq = m.seq AND hr.known_seq = m.known_seq
  LEFT JOIN teams h ON h.seq = hr.vseq
  LEFT JOIN (SELECT * FROM away_ranked WHERE rn = 1) ar ON ar.seq = m.seq AND ar.known_seq = m.known_seq
  LEFT JOIN teams a ON a.seq = ar.vseq),
compared AS (
  SELECT *, row_number() OVER w = 1
         OR home_name IS DISTINCT FROM lag(home_name) OVER w OR home_players IS DISTINCT FROM lag(home_players) OVER w
         OR home_scored IS DISTINCT FROM lag(home_scored) OVER w OR home_yellows IS DISTINCT FROM lag(home_yellows) OVER w
         OR away_name IS DISTINCT FROM lag(away_name) OVER w OR away_players IS DISTINCT FROM lag(away_players) OVER w
         OR away_scored IS DISTINCT FROM lag(away_scored) OVER w OR away_yellows IS DISTINCT FROM lag(away_yellows) OVER w AS changed
  FROM records WINDOW w AS (PARTITION BY seq ORDER BY known_seq))
SELECT id, seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY known_seq) AS INTEGER) AS revision, known_seq, stake, outcome,
       home_id, home_name, home_players, home_scored, home_yellows, away_id, away_name, away_players, away_scored, away_yellows
FROM compared WHERE changed
