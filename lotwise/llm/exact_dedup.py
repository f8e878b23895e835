"""Exact de-duplication of documents with streaming state.

Two texts are equal when they are identical after every white-space character
(space, tab, line feed, vertical tab, form feed, carriage return) is deleted.
A stream over the landed documents keeps, per SHA-256 digest and without
expiry, how many documents carry it and which of them stays: the one with the
most characters in its original text, then the smallest id. The state lives
in RocksDB on the executors' disks and is saved to the shared folder, so it is
not limited by memory and survives lost executors. A digest alone never drops
a document: the landed text of each hit is compared with the text that the
state's locator (a row number in the landed table) points to.

Defined results for odd rows: a NULL text counts as empty; a NULL id loses to
every other id; of rows that repeat both id and text, one stays; texts with
equal digests but different content stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.llm.staging import stage, stage_files
from lotwise.session import new_run_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def squeezed(text: Column) -> Column:
    """The text without white space; empty for NULL."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


STATE_SCHEMA = "digest string, size long, best struct<n_chars: int, id: long, row_no: long>"


def _best() -> Column:
    """The group's row that stays: most characters, smallest id, smallest row
    number. The complement turns "smallest" into "largest" without overflow,
    and NULL sorts below every number."""
    key = F.struct("n_chars", F.bitwise_not("id").alias("id"), F.bitwise_not("row_no").alias("row_no"))
    return F.max(key).alias("best")


def _kept() -> list[Column]:
    return [F.bitwise_not("best.row_no").alias("keep_row"), F.bitwise_not("best.id").alias("keep_id")]


def digest_state(spark: SparkSession, landed: str, schema: T.StructType) -> DataFrame:
    """Per digest: ``size``, and ``keep_row`` and ``keep_id`` of the document
    that stays, gathered by a stateful stream over the folder ``landed``."""
    out = new_run_dir(spark, "exact-dedup-state")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Many small stores: do not reserve disk for each one's logs.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    state = (
        session.readStream.schema(schema)
        .parquet(landed)
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("size"), _best())
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        # A batch that is replayed after a failure replaces its own folder.
        batch.write.mode("overwrite").parquet(f"{out}/groups/batch={batch_id}")

    spark.createDataFrame([], STATE_SCHEMA).write.parquet(f"{out}/groups/batch=-1")
    (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/progress")
        .trigger(availableNow=True)
        .foreachBatch(save)
        .start()
        .awaitTermination()
    )
    # Later batches only ever raise a group's size and its best row.
    return (
        spark.read.schema(STATE_SCHEMA)
        .parquet(f"{out}/groups")
        .groupBy("digest")
        .agg(F.max("size").alias("size"), F.max("best").alias("best"))
        .select("digest", "size", *_kept())
    )


def _same_bytes(landed: DataFrame, groups: DataFrame) -> DataFrame:
    """``row_no``, ``keep_row`` and ``keep_id`` of every document whose digest
    another one shares, after comparing the whole texts."""
    members = stage(
        landed.join(groups.where("size > 1"), "digest").select(
            "row_no", "id", "n_chars", "digest", "keep_row", "keep_id", squeezed(F.col("doc.text")).alias("content")
        ),
        "exact-dedup-hits",
    )
    kept = members.where("row_no = keep_row").select("keep_row", F.col("content").alias("kept_content"))
    compared = members.join(kept, "keep_row")
    equal = compared.where("content = kept_content").select("row_no", "keep_row", "keep_id")
    # Different texts under one digest are grouped by their content instead.
    strays = compared.where("content <> kept_content").select("row_no", "id", "n_chars", "digest", "content")
    regrouped = strays.join(strays.groupBy("digest", "content").agg(_best()), ["digest", "content"])
    return stage(equal.unionByName(regrouped.select("row_no", *_kept())), "exact-dedup-equal")


def _group(docs: DataFrame, digest: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The landed documents, the state by digest, and the compared hits."""
    spark = docs.sparkSession
    # One struct holds all columns of the documents, so that no name clashes.
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        F.col("doc_id").cast("long").alias("id"),
        F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
        digest(squeezed(F.col("text"))).alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
    )
    folder = stage_files(rows, "exact-dedup-landed")
    landed = spark.read.schema(rows.schema).parquet(folder)
    groups = stage(digest_state(spark, folder, rows.schema), "exact-dedup-groups")
    return landed, groups, _same_bytes(landed, groups)


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the document of its
    group that stays), ``group_size``, ``kept`` and ``digest``.

    ``docs`` needs ``doc_id`` and ``text``. ``digest`` maps a squeezed text to
    the key of the state; which documents are equal does not depend on it.
    """
    landed, groups, equal = _group(docs, digest)
    rows = landed.select("row_no", "id", "digest")
    single = rows.join(groups.where("size = 1"), "digest").select(
        "id", "keep_id", F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    sizes = equal.groupBy("keep_row").agg(F.count(F.lit(1)).alias("group_size"))
    shared = (
        rows.join(equal, "row_no")
        .join(sizes, "keep_row")
        .select("id", "keep_id", "group_size", (F.col("row_no") == F.col("keep_row")).alias("kept"), "digest")
    )
    return single.unionByName(shared).withColumnRenamed("id", "doc_id")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each group of equal texts."""
    landed, _, equal = _group(docs, sha256)
    dropped = equal.where("row_no <> keep_row").select("row_no")
    return landed.join(dropped, "row_no", "left_anti").select("doc.*")
