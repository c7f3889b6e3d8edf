-- Team state as it stood at 2026-10-15T00:00:00Z.
SELECT id, name, players, stats.scored AS scored, stats.yellows AS yellows,
       ts AS version_ts, seq AS version_seq
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) AS rn
      FROM team_versions
      WHERE id IS NOT NULL AND ts <= TIMESTAMPTZ '2026-10-15 00:00:00+00')
WHERE rn = 1
