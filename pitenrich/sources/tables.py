"""Typed tables: bet and team histories, leg streams and message dumps.

Each loader takes the folder that holds the tables and returns a DataFrame
with the declared schema, so no job depends on schema inference and column
pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitenrich import schemas

TABLE_SCHEMAS = {
    "wagers": schemas.WAGER_HISTORY,
    "team_versions": schemas.TEAM_HISTORY,
    "wager_messages": schemas.MESSAGE,
    "team_messages": schemas.MESSAGE,
    "leg_events": schemas.LEG_EVENT,
    "bet_feed": schemas.WAGER_HISTORY,
    "team_feed": schemas.TEAM_HISTORY,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def wagers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wagers")


def team_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "team_versions")


def wager_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wager_messages")


def team_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "team_messages")


def leg_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "leg_events")


def feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Bets and team versions whose ``seq`` comes from one landing order."""
    return read_table(spark, folder, "bet_feed"), read_table(spark, folder, "team_feed")


def distinct_occurrences(bets: DataFrame) -> DataFrame:
    """One row per bet occurrence (id, seq); exact copies count once.

    Rows equal in seq are copies, so a hash aggregate on the two keys keeps any
    one of them. The keys are near-unique, so this shuffle is skew-free.
    """
    return bets.dropDuplicates(["id", "seq"])


def distinct_versions(versions: DataFrame) -> DataFrame:
    """Team versions with exact copies (same seq) removed and null ids dropped."""
    return versions.filter("id IS NOT NULL").dropDuplicates(["id", "seq"])
