-- Ids whose current squads share at least half of their players, also through others, and their main id.
WITH RECURSIVE latest AS (
    SELECT id, list_distinct(list_filter(players, lambda p: p IS NOT NULL)) AS squad
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) AS rn FROM team_versions WHERE id IS NOT NULL)
    WHERE rn = 1),
members AS (SELECT id, len(squad) AS size, unnest(squad) AS player FROM latest),
links AS (
    SELECT a.id, b.id AS other
    FROM members a JOIN members b ON a.player = b.player
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 2 * count(*) >= a.size + b.size - count(*)),
reached AS (SELECT id, other FROM links UNION SELECT r.id, l.other FROM reached r JOIN links l ON r.other = l.id),
teams AS (SELECT id, min(other) AS team FROM reached GROUP BY id),
counted AS (SELECT id, team, versions FROM teams JOIN (SELECT id, count(DISTINCT seq) AS versions FROM team_versions GROUP BY id) USING (id))
SELECT id, first_value(id) OVER (PARTITION BY team ORDER BY versions DESC, id) AS main_id, versions
FROM counted
QUALIFY count(*) OVER (PARTITION BY team) > 1
