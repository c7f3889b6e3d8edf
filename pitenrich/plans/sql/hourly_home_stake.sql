-- Bets and stake per home team and whole hour of bet time.
WITH b AS (SELECT DISTINCT id, seq, home.id AS team_id, stake, ts FROM wagers WHERE home.id IS NOT NULL)
SELECT team_id, date_trunc('hour', ts) AS window_start,
       date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS bets, coalesce(sum(stake), 0.0) AS total_stake
FROM b GROUP BY ALL
