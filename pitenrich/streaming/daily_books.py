"""Stakes per team and day that are closed while bets stream in.

A day closes when the first bet lands that was placed ``GRACE`` or more after the
day's end. Its figures are then written once; bets that land later are booked
as adjustments beside them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitenrich.operators.changelog import utc_day
from pitenrich.session import scratch_dir
from pitenrich.streaming import sources
from pitenrich.streaming.jobs import run_until_consumed

GRACE = "INTERVAL 6 HOURS"
STAKE = "decimal(38,10)"  # sums are exact, in whatever order bets are added

BETS = f"seq long, teams array<string>, stake {STAKE}, day date, batch long"
CLOSERS = "day date, seq long, batch long"
ENTRIES = f"day date, team_id string, bets long, stake {STAKE}, batch long"


def _totals(bets: DataFrame) -> DataFrame:
    return bets.select("day", F.explode("teams").alias("team_id"), "stake").groupBy("day", "team_id").agg(
        F.count("*").alias("bets"), F.sum("stake").alias("stake"))


def _with_close(rows: DataFrame, closers: DataFrame) -> DataFrame:
    """Add ``close_seq``: the first bet that closed the row's day, null while it is open.

    A bet that closes a day also closes all days before it. The window runs over
    one row per calendar day.
    """
    days = rows.select("day", F.lit(None).cast("long").alias("seq")).distinct().unionByName(closers.select("day", "seq"))
    closes = days.groupBy("day").agg(F.min("seq").alias("seq")).select(
        "day", F.min("seq").over(Window.orderBy(F.desc("day"))).alias("close_seq"))
    return rows.join(closes, "day")


class DailyBooks:
    """Handler of micro-batches of bets, which keeps its books in the folder ``root``.

    Bets are to land in the order of ``seq``. Copies of a bet, in whatever batch, count
    once. Each batch writes folders of its own and reads those of earlier ones only, so
    a batch that is run again after a failure changes nothing.
    """

    def __init__(self, root: str):
        self.root = root

    def _read(self, spark: SparkSession, name: str, schema: str, before: int | None = None) -> DataFrame:
        if before == 0:
            return spark.createDataFrame([], schema)
        table = spark.read.schema(schema).parquet(f"{self.root}/{name}")
        return table if before is None else table.filter(F.col("batch") < before)

    def _write(self, rows: DataFrame, name: str, batch: int, *partitions: str) -> None:
        rows.write.mode("overwrite").partitionBy(*partitions).parquet(f"{self.root}/{name}/batch={batch}")

    def __call__(self, bets: DataFrame, batch: int) -> None:
        spark = bets.sparkSession
        stored, closers = self._read(spark, "bets", BETS, batch), self._read(spark, "closers", CLOSERS, batch)
        new = bets.filter("ts IS NOT NULL").dropDuplicates(["seq"]).withColumn("day", utc_day(F.col("ts")))
        first, last = new.agg(F.min("day"), F.max("day")).first()
        known = stored.filter(F.col("day").between(F.lit(first), F.lit(last))).select("day", "seq")
        new = new.join(known, ["day", "seq"], "left_anti")
        teams = F.array_compact(F.array_distinct(F.array("home.id", "away.id")))
        self._write(new.select("seq", teams.alias("teams"), F.col("stake").try_cast(STAKE).alias("stake"), "day").hint("rebalance", "day"), "bets", batch, "day")
        closing = F.date_sub(utc_day(F.col("ts") - F.expr(GRACE)), 1)
        self._write(new.groupBy(closing.alias("day")).agg(F.min("seq").alias("seq")), "closers", batch)

        closed_before = closers.agg(F.max("day")).first()[0]
        is_open = F.lit(True) if closed_before is None else F.col("day") > F.lit(closed_before)
        rows = _with_close(self._read(spark, "bets", BETS).filter((F.col("batch") == batch) | (is_open & (F.col("batch") < batch))),
                           self._read(spark, "closers", CLOSERS).filter(F.col("batch") <= batch)).filter("close_seq IS NOT NULL")
        in_time: Column = is_open & (F.col("seq") < F.col("close_seq"))
        self._write(_totals(rows.filter(in_time)), "closed", batch)
        self._write(_totals(rows.filter(~in_time)), "adjustments", batch)

    def report(self, spark: SparkSession) -> DataFrame:
        """Per day and team the closed figures, or those so far, and what was booked later."""
        closers = self._read(spark, "closers", CLOSERS)
        still_open = _with_close(self._read(spark, "bets", BETS), closers).filter("close_seq IS NULL")
        entries = self._read(spark, "closed", ENTRIES).drop("batch").unionByName(_totals(still_open)).withColumn("late", F.lit(False)).unionByName(
            self._read(spark, "adjustments", ENTRIES).drop("batch").withColumn("late", F.lit(True)))
        total = lambda column, late: F.coalesce(F.sum(F.when(F.col("late") == late, F.col(column))), F.lit(0))
        books = entries.groupBy("day", "team_id").agg(
            total("bets", False).alias("closed_bets"), total("stake", False).cast("double").alias("closed_stake"),
            total("bets", True).alias("late_bets"), total("stake", True).cast("double").alias("late_stake"))
        return _with_close(books, closers).select("day", "team_id", "close_seq", "closed_bets", "closed_stake", "late_bets", "late_stake")


def close_daily_books_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the bet feed as a stream and report the books once all of it is read."""
    root = scratch_dir(spark, "daily-books")
    books = DailyBooks(f"{root}/books")
    run_until_consumed(sources.table_stream(spark, folder, "bet_feed"), books, f"{root}/checkpoint")
    return books.report(spark)
