"""Jobs: enrichment, reports over bets, team changelogs and legs, message replay
and message-log checks. Each ``*_job(spark, folder)`` reads the tables of a
folder and returns a DataFrame."""
