-- End-of-day state of every team from its first version's day to 2026-12-31.
WITH v AS (
  SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM team_versions WHERE id IS NOT NULL),
firsts AS (SELECT id, min(day) AS first_day FROM v GROUP BY id),
grid AS (
  SELECT f.id, CAST(d.day AS DATE) AS day
  FROM firsts f, LATERAL (SELECT unnest(generate_series(f.first_day, DATE '2026-12-31', INTERVAL 1 DAY)) AS day) d),
ranked AS (
  SELECT g.id, g.day, v.seq, v.name, v.stats,
         row_number() OVER (PARTITION BY g.id, g.day ORDER BY v.ts DESC, v.seq DESC) AS rn
  FROM grid g JOIN v ON v.id = g.id AND v.day <= g.day)
SELECT id, day, seq AS version_seq, name, stats.scored AS scored, stats.yellows AS yellows
FROM ranked WHERE rn = 1
