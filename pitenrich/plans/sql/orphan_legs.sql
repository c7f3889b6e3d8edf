-- Legs of bet occurrences that have legs of only one role.
WITH l AS (SELECT * FROM leg_events WHERE visitingCondition IS NOT NULL),
g AS (SELECT betId, bet_seq FROM l GROUP BY betId, bet_seq HAVING count(DISTINCT visitingCondition) = 1)
SELECT l.betId, l.bet_seq, l.visitingCondition, l.participantId, l.ts
FROM l JOIN g ON g.betId = l.betId AND g.bet_seq = l.bet_seq
