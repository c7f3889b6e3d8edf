"""Clean a text corpus in stages; each works on what the stage before has kept.

``STAGES`` lists (name, function). A function takes (spark, docs, folder) and
returns a DataFrame; all but the last return the columns of the documents. The
folder holds ``documents``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitenrich.llm import decontamination, jobs, lines, near_duplicates, quality
from pitenrich.session import scratch_dir
from pitenrich.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs, read_table(spark, folder, "labels").filter("quality = 1"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines whose template recurs across documents."""
    return lines.drop_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_duplicates(docs)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.decontaminate(docs, read_table(spark, folder, "benchmark"))


def count_byte_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left to byte-level tokens."""
    return jobs.byte_tokens(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line deduplication", drop_boilerplate_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated_documents),
    ("byte-level tokens", count_byte_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written and read again."""
    docs, root = read_table(spark, sf_dir, "documents"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
