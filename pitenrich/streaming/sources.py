"""Streaming reads of the tables, and landing of history into stream folders.

A table of a folder is read as a file stream by a path pattern, so that new files of that table landing in the folder are picked up by later
micro-batches. ``land`` appends a DataFrame to a stream folder of its own;
Spark's commit protocol publishes the files only when the write commits, so a
running stream never sees half-written input. Restart and bootstrap drills use
it to land a history in phases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from pitenrich.sources.tables import TABLE_SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """``<name>*.parquet`` in ``folder``, files or folders of part files, as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def folder_stream(spark: SparkSession, path: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """All Parquet files of a stream folder fed by ``land``, with ``name``'s schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def land(df: DataFrame, path: str, order: Column | None = None, files: int = 1) -> None:
    """Append ``df`` to a stream folder as ``files`` new files, ranged by ``order``."""
    out = df.repartitionByRange(files, order) if order is not None else df.repartition(files)
    out.write.mode("append").parquet(path)
