"""Record schemas shared by every job.

All fields are nullable: producers send plain objects without validation.
Ids are strings and compare exactly ("10", "010" and " 10" are three keys).
"""

from pyspark.sql import types as T

SIDE = T.StructType([T.StructField("id", T.StringType())])

STATS = T.StructType([
    T.StructField("scored", T.IntegerType()),
    T.StructField("yellows", T.IntegerType()),
])

# A bet as the producer sends it.
BET = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("stake", T.DoubleType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("home", SIDE),
    T.StructField("away", SIDE),
])

# A full replacement of one team's record.
PARTICIPANT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("players", T.ArrayType(T.StringType())),
    T.StructField("stats", STATS),
])

# One side of a bet.
LEG = T.StructType([
    T.StructField("betId", T.StringType()),
    T.StructField("stake", T.DoubleType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("participantId", T.StringType()),
    T.StructField("visitingCondition", T.StringType()),
])

# A leg with the team state it was enriched with.
ENRICHED_LEG = T.StructType(LEG.fields + [
    T.StructField("name", T.StringType()),
    T.StructField("scored", T.IntegerType()),
    T.StructField("yellows", T.IntegerType()),
    T.StructField("players", T.ArrayType(T.StringType())),
])

# The merged output: a bet with both teams nested.
ENRICHED_BET = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("stake", T.DoubleType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("home", PARTICIPANT),
    T.StructField("away", PARTICIPANT),
])

# Columns of a message dump, as Spark's Kafka source yields them.
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Typed histories: the records plus event time and landing order.
WAGER_HISTORY = T.StructType(BET.fields + [
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

TEAM_HISTORY = T.StructType(PARTICIPANT.fields + [
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

LEG_EVENT = T.StructType([
    T.StructField("betId", T.StringType()),
    T.StructField("bet_seq", T.LongType()),
    T.StructField("visitingCondition", T.StringType()),
    T.StructField("participantId", T.StringType()),
    T.StructField("stake", T.DoubleType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("scored", T.IntegerType()),
    T.StructField("yellows", T.IntegerType()),
    T.StructField("players", T.ArrayType(T.StringType())),
    T.StructField("ts", T.TimestampType()),
])

HOME = "HOME"
AWAY = "AWAY"
ROLES = (HOME, AWAY)
