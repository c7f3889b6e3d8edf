-- One-row health report of an enrichment run.
WITH bets AS (
  SELECT id, seq, any_value(home) AS home, any_value(away) AS away, any_value(ts) AS ts
  FROM wagers GROUP BY id, seq),
legs AS (
  SELECT id, seq, ts, 'HOME' AS role, home.id AS pid FROM bets
  UNION ALL
  SELECT id, seq, ts, 'AWAY' AS role, away.id AS pid FROM bets),
ranked AS (
  SELECT l.id, l.seq, l.role, l.pid, v.seq AS vseq,
         row_number() OVER (PARTITION BY l.id, l.seq, l.role ORDER BY v.ts DESC, v.seq DESC) AS rn
  FROM legs l JOIN team_versions v ON v.id = l.pid AND v.ts <= l.ts),
latest AS (
  SELECT id, seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) AS rn
                       FROM team_versions WHERE id IS NOT NULL) WHERE rn = 1),
best AS (
  SELECT r.id, r.seq, r.role, r.vseq = t.seq AS final
  FROM ranked r JOIN latest t ON t.id = r.pid WHERE r.rn = 1),
per AS (
  SELECT b.id, b.seq, b.home.id AS hid, b.away.id AS aid,
         h.id IS NOT NULL AS hm, a.id IS NOT NULL AS am,
         coalesce(h.final, false) AND coalesce(a.final, false) AS both_final
  FROM bets b
  LEFT JOIN best h ON h.id = b.id AND h.seq = b.seq AND h.role = 'HOME'
  LEFT JOIN best a ON a.id = b.id AND a.seq = b.seq AND a.role = 'AWAY')
SELECT count(*) AS bets,
       count(*) FILTER (WHERE hm AND am) AS enriched,
       count(*) FILTER (WHERE hm <> am) AS one_side_unmatched,
       count(*) FILTER (WHERE NOT hm AND NOT am) AS both_sides_unmatched,
       count(*) FILTER (WHERE NOT hm) + count(*) FILTER (WHERE NOT am) AS unmatched_legs,
       count(*) FILTER (WHERE hid IS NOT NULL AND hid = aid) AS same_team,
       count(*) FILTER (WHERE hm AND am AND both_final) AS both_final
FROM per
