-- Bet ids with more than one occurrence and whether the occurrences disagree.
WITH bets AS (SELECT DISTINCT * FROM wagers)
SELECT id, count(*) AS occurrences, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT {'s': stake, 'o': outcome, 'h': home, 'a': away}) > 1 AS fields_differ
FROM bets GROUP BY id HAVING count(*) > 1
