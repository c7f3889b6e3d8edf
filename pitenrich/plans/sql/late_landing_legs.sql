-- Legs whose team version by time isn't the last one to have landed before the bet, and how the two differ.
WITH bets AS (SELECT DISTINCT * FROM bet_feed),
teams AS (SELECT DISTINCT * FROM team_feed WHERE id IS NOT NULL),
legs AS (
  SELECT id AS betId, seq, 'HOME' AS visitingCondition, home.id AS participantId, ts FROM bets
  UNION ALL
  SELECT id, seq, 'AWAY', away.id, ts FROM bets),
timed AS (
  SELECT l.seq, l.visitingCondition, v.seq AS vseq,
         row_number() OVER (PARTITION BY l.seq, l.visitingCondition ORDER BY v.ts DESC, v.seq DESC) AS rn
  FROM legs l JOIN teams v ON v.id = l.participantId AND v.ts <= l.ts),
arrival AS (
  SELECT l.seq, l.visitingCondition, v.seq AS vseq,
         row_number() OVER (PARTITION BY l.seq, l.visitingCondition ORDER BY v.seq DESC) AS rn
  FROM legs l JOIN teams v ON v.id = l.participantId AND v.seq < l.seq),
both_versions AS (
  SELECT l.*, t.vseq AS timed_seq, a.vseq AS arrival_seq
  FROM legs l
  LEFT JOIN (SELECT * FROM timed WHERE rn = 1) t ON t.seq = l.seq AND t.visitingCondition = l.visitingCondition
  LEFT JOIN (SELECT * FROM arrival WHERE rn = 1) a ON a.seq = l.seq AND a.visitingCondition = l.visitingCondition)
SELECT b.betId, b.seq, b.visitingCondition, b.participantId, b.timed_seq, b.arrival_seq,
       coalesce(a.ts > b.ts, false) AS newer_seen, coalesce(b.timed_seq > b.seq, false) AS landed_late,
       list_filter([CASE WHEN t.name IS DISTINCT FROM a.name THEN 'name' END,
                    CASE WHEN t.players IS DISTINCT FROM a.players THEN 'players' END,
                    CASE WHEN t.stats.scored IS DISTINCT FROM a.stats.scored THEN 'scored' END,
                    CASE WHEN t.stats.yellows IS DISTINCT FROM a.stats.yellows THEN 'yellows' END], lambda x: x IS NOT NULL) AS differing
FROM both_versions b LEFT JOIN teams t ON t.seq = b.timed_seq LEFT JOIN teams a ON a.seq = b.arrival_seq
WHERE b.timed_seq IS DISTINCT FROM b.arrival_seq
