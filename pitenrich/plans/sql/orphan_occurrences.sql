-- Bet occurrences whose partner role has no leg within one hour of the first leg.
WITH l AS (SELECT * FROM leg_events WHERE visitingCondition IS NOT NULL),
f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY betId, bet_seq
                                 ORDER BY ts, CASE WHEN visitingCondition = 'HOME' THEN 0 ELSE 1 END) AS rn
    FROM l) WHERE rn = 1)
SELECT f.betId, f.bet_seq, f.visitingCondition, f.participantId, f.ts,
       EXISTS (SELECT 1 FROM l o WHERE o.betId = f.betId AND o.bet_seq = f.bet_seq
               AND o.visitingCondition <> f.visitingCondition) AS partner_late
FROM f
WHERE NOT EXISTS (SELECT 1 FROM l o WHERE o.betId = f.betId AND o.bet_seq = f.bet_seq
                  AND o.visitingCondition <> f.visitingCondition AND o.ts <= f.ts + INTERVAL 1 HOUR)
