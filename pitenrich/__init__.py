"""Point-in-time enrichment of bet streams with team changelogs, on Spark.

The package splits bets into one leg per side, attaches to every leg the team
record as it stood when the bet was placed, and merges the legs back into one
nested record. Everything is expressed with the DataFrame API so that Catalyst
plans it and the same operators run in batch jobs and in Structured Streaming.

Layout:

* ``sources``   - typed tables, message dumps, topic selection, message sinks.
* ``functions`` - JSON decoding/encoding and nested-record builders.
* ``operators`` - split/merge by role, the skew-aware as-of join, changelog
  and message-log operators, keyed upserts.
* ``plans``     - the enrichment jobs and reports, one function per job.
* ``streaming`` - the restartable streaming jobs and stateful operators.
"""

from pitenrich.schemas import BET, ENRICHED_LEG, LEG, PARTICIPANT

__all__ = ["BET", "PARTICIPANT", "LEG", "ENRICHED_LEG"]
