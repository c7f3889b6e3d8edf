-- One nested bet per (betId, bet_seq) holding both roles; earliest leg per role.
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY betId, bet_seq, visitingCondition ORDER BY ts) AS rn
  FROM leg_events WHERE visitingCondition IS NOT NULL),
h AS (SELECT * FROM l WHERE rn = 1 AND visitingCondition = 'HOME'),
a AS (SELECT * FROM l WHERE rn = 1 AND visitingCondition = 'AWAY')
SELECT h.betId AS id, h.bet_seq, h.stake, h.outcome,
       {'id': h.participantId, 'name': h.name, 'players': h.players,
        'stats': {'scored': h.scored, 'yellows': h.yellows}} AS home,
       {'id': a.participantId, 'name': a.name, 'players': a.players,
        'stats': {'scored': a.scored, 'yellows': a.yellows}} AS away
FROM h JOIN a ON a.betId = h.betId AND a.bet_seq = h.bet_seq
