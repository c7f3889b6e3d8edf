-- Per UTC day of bet time: bet occurrences, enriched bets and unmatched legs.
WITH bets AS (
  SELECT id, seq, any_value(home) AS home, any_value(away) AS away, any_value(ts) AS ts
  FROM wagers GROUP BY id, seq),
legs AS (
  SELECT id, seq, ts, 'HOME' AS role, home.id AS pid FROM bets
  UNION ALL
  SELECT id, seq, ts, 'AWAY' AS role, away.id AS pid FROM bets),
matched AS (
  SELECT DISTINCT l.id, l.seq, l.role
  FROM legs l JOIN team_versions v ON v.id = l.pid AND v.ts <= l.ts),
per AS (
  SELECT CAST(timezone('UTC', b.ts) AS DATE) AS day,
         h.id IS NOT NULL AS hm, a.id IS NOT NULL AS am
  FROM bets b
  LEFT JOIN matched h ON h.id = b.id AND h.seq = b.seq AND h.role = 'HOME'
  LEFT JOIN matched a ON a.id = b.id AND a.seq = b.seq AND a.role = 'AWAY')
SELECT day, count(*) AS bets, count(*) FILTER (WHERE hm AND am) AS enriched,
       count(*) FILTER (WHERE NOT hm) + count(*) FILTER (WHERE NOT am) AS unmatched_legs
FROM per GROUP BY day
