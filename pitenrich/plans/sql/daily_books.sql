-- Stakes per UTC day and team that landed before the day closed, and those that landed later.
WITH bets AS (
    SELECT DISTINCT ON (seq) seq, stake, home.id AS home_id, away.id AS away_id, ts,
           CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day
    FROM bet_feed WHERE ts IS NOT NULL),
closes AS (
    SELECT day, (SELECT min(seq) FROM bets WHERE epoch_us(ts) >= epoch_us(d.day + INTERVAL 30 HOURS)) AS close_seq
    FROM (SELECT DISTINCT day FROM bets) d),
legs AS (
    SELECT day, seq, stake, home_id AS team_id FROM bets WHERE home_id IS NOT NULL
    UNION ALL
    SELECT day, seq, stake, away_id FROM bets WHERE away_id IS NOT NULL AND away_id IS DISTINCT FROM home_id)
SELECT day, team_id, close_seq,
       count(*) FILTER (close_seq IS NULL OR seq < close_seq) AS closed_bets,
       coalesce(sum(stake) FILTER (close_seq IS NULL OR seq < close_seq), 0.0) AS closed_stake,
       count(*) FILTER (seq > close_seq) AS late_bets,
       coalesce(sum(stake) FILTER (seq > close_seq), 0.0) AS late_stake
FROM legs JOIN closes USING (day)
GROUP BY day, team_id, close_seq
