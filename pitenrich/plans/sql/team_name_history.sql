-- Every name each team carried, with first and last sighting.
WITH v AS (SELECT DISTINCT * FROM team_versions WHERE id IS NOT NULL AND name IS NOT NULL)
SELECT id, name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS versions
FROM v GROUP BY id, name
