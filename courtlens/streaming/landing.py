"""Incremental ingestion of landed responses with Structured Streaming.

Landing rows arrive as a file stream in any split. Each micro-batch is handled
in ``foreachBatch``:

1. The batch's best landing per url is compared with the *winners index*
   (url -> lowest fetch_seq seen in earlier batches, narrow columns only).
   Only landings that are new for their url, or earlier than the stored one,
   go on; a url is written again only when a late, earlier landing beats it.
2. Those landings are recorded in the index and turned into per-page outputs
   (case rows, quarantined bodies, or per-page partial aggregates).
3. Every write goes to a folder named by the batch id, in overwrite mode, and
   reads of the index skip the current and later batches. A batch replayed
   after a failure therefore rewrites exactly what it wrote before: outputs are
   exactly-once without a transactional table format.

Readers resolve the current answer at read time: outputs of pages that are no
longer the winner for their url are dropped by a join on fetch_seq, then the
small per-page partials are summed. State lives in the files, so a restarted
query resumes from its checkpoint and the store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlens.plans.numbering import join_small
from courtlens.sources import responses as rs

PageOutput = Callable[[DataFrame], DataFrame]


def landing_stream(spark: SparkSession, data_dir: str, name: str = "responses", max_files: int | None = None):
    """The landing table(s) ``<name>*.parquet`` under ``data_dir`` read as a stream.

    Each may be a single file or a folder of part files; files that land in
    either form later belong to the stream as well.
    """
    tables = f"{data_dir.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(tables).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(tables)


def _read_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema + ", batch_id long")


INDEX_SCHEMA = "url string, fetch_seq bigint, jurisdiction string"


def winners(spark: SparkSession, root: str, before_batch: int | None = None) -> DataFrame:
    """url -> lowest fetch_seq recorded so far (optionally only from earlier batches)."""
    idx = _read_partitions(spark, f"{root}/index", INDEX_SCHEMA)
    if before_batch is not None:
        idx = idx.where(F.col("batch_id") < F.lit(before_batch))
    return idx.groupBy("url").agg(F.min("fetch_seq").alias("fetch_seq"))


def process_batch(batch: DataFrame, batch_id: int, root: str, outputs: dict[str, PageOutput]) -> None:
    """Record improved landings of one micro-batch and write their page outputs."""
    spark = batch.sparkSession
    rows = batch.select(*rs.LANDING_COLUMNS)
    best = rs.first_per_url(rows.select("url", "fetch_seq", "jurisdiction"))
    stored = winners(spark, root, batch_id).withColumnRenamed("fetch_seq", "_stored_seq")
    improved = best.join(stored, "url", "left").where(
        F.col("_stored_seq").isNull() | (F.col("fetch_seq") < F.col("_stored_seq"))
    ).select("url", "fetch_seq", "jurisdiction")
    improved.write.mode("overwrite").parquet(f"{root}/index/batch_id={batch_id}")
    index_now = spark.read.parquet(f"{root}/index/batch_id={batch_id}")
    pages = join_small(
        rows, index_now.select("fetch_seq"), "fetch_seq", "left_semi", known_rows=index_now.count()
    ).dropDuplicates(["fetch_seq"])
    for name, make in outputs.items():
        make(pages).write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")


def run_landing_stream(
    stream: DataFrame, root: str, outputs: dict[str, PageOutput], checkpoint: str | None = None
):
    """Process everything available on ``stream`` into the store at ``root``; blocks until done."""
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, root, outputs))
        .option("checkpointLocation", checkpoint or f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def current_output(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Rows of output ``name`` that belong to each url's current winning landing."""
    out = _read_partitions(spark, f"{root}/{name}", schema).drop("batch_id")
    win = winners(spark, root).select("fetch_seq")
    # One winner per landed url: its count bounds the broadcast of this narrow set.
    return join_small(out, win, "fetch_seq", "left_semi", known_rows=win.count())
