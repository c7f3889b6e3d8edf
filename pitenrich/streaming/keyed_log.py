"""A keyed table kept as one folder per micro-batch (or merge run).

Streaming jobs write their output from ``foreachBatch``. Writing each batch to
its own ``batch=<id>`` folder in overwrite mode makes the write idempotent: a
batch that is re-run after a failure replaces exactly what it wrote before.
Later batches may correct rows of earlier ones (a late team version changes an
enrichment), so the table is read as a *keyed view*: for every key, the row
from the highest batch wins, and rows flagged as deleted are dropped. This is
how a compacted message topic is read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"
DELETED = "_deleted"


class KeyedLog:
    """Per-batch folders under ``path`` holding rows keyed by ``keys``.

    With ``compact_every=K``, every K-th batch also writes a
    compacted base holding all rows so far (``_base/upto=<id>``; folders whose
    names start with an underscore are skipped by Spark's file listing).
    Bounded reads (``upto``/``below``) then read the latest base plus at most
    K batch folders named by a glob, instead of listing every batch folder a
    long-running stream has written. Nothing is deleted; old batch folders can
    be removed by a retention job once a base covers them.
    """

    def __init__(self, path: str, keys: list[str], schema: T.StructType | None = None,
                 partition_by: list[str] | None = None, compact_every: int | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.partition_by = list(partition_by or [])
        self.compact_every = compact_every

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace the rows of ``batch_id`` (idempotent on re-run)."""
        if self.schema is None:
            self.schema = df.schema
        if self.partition_by:
            # Range-cluster rows by folder, then key: each task writes a contiguous
            # run of folders (few files per folder, folders written in parallel),
            # and a folder holding most rows is split over several tasks.
            df = df.repartitionByRange(*[F.col(c) for c in self.partition_by + self.keys])
        df.write.mode("overwrite").partitionBy(*self.partition_by).parquet(self.batch_path(batch_id))

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return self._read(spark, self.batch_path(batch_id), with_batch=False)

    def read_all(self, spark: SparkSession, upto: int | None = None,
                 below: int | None = None) -> DataFrame:
        """Every row written by batches up to ``upto`` / below ``below``, with ``batch``."""
        if below is not None:
            upto = below - 1 if upto is None else min(upto, below - 1)
        if self.compact_every and self.schema is not None and upto is not None:
            return self._read_bounded(spark, upto)
        df = self._read(spark, self.path, with_batch=True)
        if upto is not None:
            df = df.filter(F.col(BATCH) <= upto)
        return df

    def base_path(self, upto: int) -> str:
        return f"{self.path}/_base/upto={upto}"

    def _base_before(self, upto: int) -> int | None:
        """The latest compacted batch id usable when reading up to ``upto``.

        Bases are written at the end of batches K-1, 2K-1, ...; a read during
        batch ``b`` may only use a base written by an earlier, committed batch.
        """
        k = self.compact_every
        base = (upto // k) * k - 1
        return base if 0 <= base < upto else None

    def _read_bounded(self, spark: SparkSession, upto: int) -> DataFrame:
        base = self._base_before(upto) if upto > 0 else None
        # A base may be missing (another interval before a restart); an older one or the batches serve.
        while base is not None and not self._exists(spark, self.base_path(base)):
            base = base - self.compact_every if base >= self.compact_every else None
        first = 0 if base is None else base + 1
        parts = []
        if base is not None:
            parts.append(self._read(spark, self.base_path(base), with_batch=True, base=True))
        if upto >= first:
            ids = ",".join(str(i) for i in range(first, upto + 1))
            parts.append(self._read(spark, f"{self.path}/{BATCH}={{{ids}}}", with_batch=True))
        if not parts:
            return self._empty(spark, with_batch=True)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def maybe_compact(self, spark: SparkSession, batch_id: int) -> None:
        """At the end of every K-th batch, write the base holding all rows so far."""
        k = self.compact_every
        if not k or self.schema is None or (batch_id + 1) % k:
            return
        rows = self._read_bounded(spark, batch_id)
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(self.base_path(batch_id))

    def view(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The current row per key: last batch wins; deleted rows are dropped."""
        return self.resolve(self.read_all(spark, upto))

    def resolve(self, df: DataFrame) -> DataFrame:
        """Latest row per key of rows read with ``read_all`` (possibly filtered first)."""
        values = [c for c in df.columns if c not in self.keys and c != BATCH]
        # Few keys repeat within a file, so sorting its rows before the shuffle would merge next to none.
        latest = df.repartition(*self.keys).groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
        out = latest.select(*self.keys, *[F.col("_row").getField(c).alias(c) for c in values])
        if DELETED in values:
            out = out.filter(~F.coalesce(F.col(DELETED), F.lit(False))).drop(DELETED)
        return out

    def _exists(self, spark: SparkSession, path: str) -> bool:
        try:
            spark.read.schema(self.schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    def _schema(self, with_batch: bool) -> T.StructType:
        fields = list(self.schema.fields)
        if with_batch:
            fields.append(T.StructField(BATCH, T.LongType()))
        return T.StructType(fields)

    def _empty(self, spark: SparkSession, with_batch: bool) -> DataFrame:
        return spark.createDataFrame([], self._schema(with_batch))

    def _read(self, spark: SparkSession, path: str, with_batch: bool,
              base: bool = False) -> DataFrame:
        try:
            reader = spark.read
            if self.schema is not None:
                reader = reader.schema(self._schema(with_batch))
            if with_batch and not base and self.compact_every and self.schema is not None:
                reader = reader.option("basePath", self.path)
            return reader.parquet(path)
        except AnalysisException as error:
            if self.schema is None or error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self._empty(spark, with_batch)
