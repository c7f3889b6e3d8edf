-- The latest version of every team by (ts, seq), taken whole.
SELECT id, name, players, stats.scored AS scored, stats.yellows AS yellows,
       ts AS version_ts, seq AS version_seq
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) AS rn
      FROM team_versions WHERE id IS NOT NULL)
WHERE rn = 1
