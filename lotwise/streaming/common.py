"""Building blocks for the streaming jobs.

* ``read_stream``: a table's landing folder (or a single file, matched with
  a one-file glob) as a file stream under its declared schema.
* ``BatchLedger``: an append-only table with one committed folder per
  micro-batch. A replayed batch (after a restart) finds its folder already
  committed and writes nothing, so each batch lands exactly once; readers
  only see folders that Spark's commit protocol finished.
* ``run_until_caught_up``: run a query until everything that has arrived is
  processed, then stop; the checkpoint keeps the progress for the next run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def stream_path(spark: SparkSession, source: str, table: str, fmt: str = "parquet") -> str:
    """The path a file stream watches: the landing folder of ``table``, or a
    glob that matches exactly the one file when the table is a single
    file."""
    path = f"{source.rstrip('/')}/{table}.{fmt}"
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{source.rstrip('/')}/{table}[.]{fmt}"
    return path


def read_stream(
    spark: SparkSession,
    source: str,
    table: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(spark, source, table, fmt))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def consume(batch: DataFrame) -> None:
    """Run a micro-batch that is already recorded. A stateful stream only
    saves its state for a batch that has been read."""
    batch.write.format("noop").mode("overwrite").save()


class BatchLedger:
    """Append-only table written once per micro-batch.

    Every ``merge_every`` batches all rows so far are also written as one
    folder, so a reader opens few folders however long the stream runs.
    ``merge`` may reduce the rows on the way (for example to the newest row
    per key).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        merge_every: int = 20,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.merge = merge or (lambda df: df)
        self.merge_every = merge_every

    def _folders(self, kind: str, after: int = -1) -> dict[int, str]:
        """Batch id -> complete folder (the first by name when one batch has
        several), for ids above ``after``."""
        fs, root = _hadoop_path(self.spark, self.root)
        if not fs.exists(root):
            return {}
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        found: dict[int, str] = {}
        for name in sorted(status.getPath().getName() for status in fs.listStatus(root)):
            if not name.startswith(f"{kind}="):
                continue
            batch = int(name[len(kind) + 1 :].split("-")[0])
            if batch > after and batch not in found and fs.exists(path(f"{self.root}/{name}/_SUCCESS")):
                found[batch] = f"{self.root}/{name}"
        return found

    def _parts(self, before: int | None = None) -> tuple[int, list[str]]:
        """The folders that hold the batches below ``before``, and how many of
        them are single batches."""
        inside = lambda folders: {k: v for k, v in folders.items() if before is None or k < before}
        merged = inside(self._folders("upto"))
        newest = max(merged, default=-1)
        single = inside(self._folders("batch", newest))
        return len(single), [*([merged[newest]] if merged else []), *single.values()]

    def has(self, batch_id: int) -> bool:
        return batch_id in self._folders("batch", batch_id - 1)

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Record a batch; a replayed one is read but not written again."""
        if self.has(batch_id):
            consume(df)
            return
        self._save("batch", batch_id, df)
        if self._parts(batch_id + 1)[0] >= self.merge_every:
            self._save("upto", batch_id, self.merge(self.read(batch_id + 1)))

    def _save(self, kind: str, batch_id: int, df: DataFrame) -> None:
        path = f"{self.root}/{kind}={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(path)

    def read(self, before: int | None = None) -> DataFrame:
        """All rows, or those of the batches below ``before``."""
        _, paths = self._parts(before)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def latest_per_key(changes: DataFrame, keys: list[str], batch_col: str = "batch_id") -> DataFrame:
    """The newest row per key of a changelog whose rows carry the batch that
    wrote them."""
    values = [c for c in changes.columns if c not in keys and c != batch_col]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(batch_col)).alias("_v"), F.max(batch_col).alias(batch_col)
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], batch_col)


def foreach_batch_into(ledger: BatchLedger, with_batch_id: bool = True) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler that appends each micro-batch to ``ledger``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) if with_batch_id else batch
        ledger.write(batch_id, out)

    return handle
