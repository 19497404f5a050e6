"""Structured Streaming versions of the extraction, snapshot and load jobs.

Each job reads an input table as a file stream (new files of a folder are new
data), keeps its progress in a checkpoint folder and writes exactly once:

* stateless record streams go to a Parquet file sink, whose commit log makes
  replayed micro-batches invisible;
* counts, snapshots and patient lines are plain Parquet folders, one per
  micro-batch, which readers reduce to the newest row of each key. A batch
  replayed after a restart adds the same rows again, which changes nothing;
* upserts go to the warehouse, tagged with the batch id, so that a replayed
  batch is skipped.

``run_until_caught_up`` processes everything available and stops, which is
how a scheduled job (or a test) drives a stream; the same queries run
continuously with a processing-time trigger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagesift.functions.urls import url_host
from pagesift.operators.dedup import drop_copies
from pagesift.operators.keys import ordered_positions
from pagesift.plans import books as bk
from pagesift.plans import companies as co
from pagesift.plans import pages as pg
from pagesift.plans import patients as pt
from pagesift.plans import warehouse as wh
from pagesift.sources import html as hx
from pagesift.sources.storage import list_names


def read_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream a table of a data folder, whether it is one Parquet file or a folder of part files."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream must be given a folder or a pattern; this pattern fits both layouts.
    return reader.parquet(f"{path}*")


def read_stream_files(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream every Parquet file of a folder (one file per arrival)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- record streams to a file sink --------------------------------------------

def card_rows(fetches: DataFrame) -> DataFrame:
    """Product cards of every OK fetch in the stream."""
    parsed = hx.extract(hx.ok_pages(fetches).select("page_id", "url", "html"), ["cards"], ["page_id"])
    return pg.cards(parsed, ["page_id"])


def extract_cards_stream(fetches: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    return (card_rows(fetches).writeStream.format("parquet")
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start(sink))


def dedup_items_stream(cards: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Normalised spider records, redelivered copies (same item_seq) dropped.

    Seen item_seq values live in the dedup state, so copies are dropped however
    far apart they arrive.
    """
    items = bk.normalized_items(drop_copies(cards, "item_seq"))
    return (items.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start(sink))


# ---- changed rows per micro-batch ---------------------------------------------------

def append_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Keep a micro-batch's changed rows in a folder of their own."""
    rows.write.mode("append").parquet(f"{folder}/batch={batch_id}")


def batch_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of all batches with their ``batch``."""
    schema = f"{schema}, batch bigint"
    if not list_names(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def newest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in [*keys, "batch"]]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_row"))
            .select(*keys, "_row.*"))


HOST_COUNTS_SCHEMA = "host string, window_start timestamp, n_fetches bigint, n_failed bigint"


def host_counts_stream(fetches: DataFrame, store_dir: str, checkpoint: str,
                       name: str = "host_counts") -> StreamingQuery:
    """Hourly fetch and failure counts per host, updated as fetches arrive.

    No watermark: a fetch counts however late it arrives, so the state keeps
    one small row per (host, hour). Each micro-batch appends only the counts it
    changed; :func:`host_counts` reads the newest row per key.
    """
    counts = (fetches.select(url_host(F.col("url")).alias("host"),
                             F.window("fetched_at", "1 hour").start.alias("window_start"),
                             pg.is_ok().alias("ok"))
              .groupBy("host", "window_start")
              .agg(F.count(F.lit(1)).alias("n_fetches"), F.count_if(~F.col("ok")).alias("n_failed")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, f"{store_dir}/{name}", batch_id)

    return (counts.writeStream.outputMode("update").foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


SNAPSHOT_SCHEMA = "url string, page_id bigint, fetched_at timestamp, n_fetches bigint, n_failed bigint"


def snapshot_stream(fetches: DataFrame, store_dir: str, checkpoint: str,
                    name: str = "page_snapshot") -> StreamingQuery:
    """Per URL, the latest OK fetch by fetch time (late, older fetches never win).

    Each micro-batch appends the snapshot rows it changed; :func:`page_snapshot`
    reads the newest row per URL.
    """
    snap = pg.snapshot(fetches)

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, f"{store_dir}/{name}", batch_id)

    return (snap.writeStream.outputMode("update").foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


VERDICT_SCHEMA = "source_file string, n_lines bigint, first_bad_line bigint, attempt string"


def patient_load_stream(lines: DataFrame, store_dir: str, checkpoint: str) -> StreamingQuery:
    """Load patient lines file by file as they arrive.

    Each micro-batch writes its typed lines, then one small row per file with
    the number of lines and the first bad one. The patient table is the lines of
    files without a bad line in any batch, so a bad line that arrives late
    removes its file's earlier rows without rewriting the table. A replayed batch
    writes its lines again; only those of one attempt per batch count.
    """
    spark = lines.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        earlier = _file_batches(spark, store_dir).where(F.col("batch") < batch_id)
        # Ids are dense within a batch, so no earlier id exceeds the number of earlier lines.
        start = earlier.agg(F.coalesce(F.sum("n_lines"), F.lit(0))).first()[0]
        attempt = uuid.uuid4().hex[:12]
        path = f"{store_dir}/lines/batch={batch_id}/attempt={attempt}"
        (ordered_positions(pt.staged_lines(batch), pt.KEYS)
         .withColumn("id", F.col("pos") + F.lit(start)).drop("pos").write.parquet(path))
        verdicts = pt.file_verdicts(spark.read.parquet(path))
        append_batch(verdicts.select("source_file", "n_lines", "first_bad_line", F.lit(attempt).alias("attempt")),
                     f"{store_dir}/verdicts", batch_id)

    return (lines.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _file_batches(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per file and batch: its lines and first bad line, by the attempt that counts."""
    rows = batch_rows(spark, f"{store_dir}/verdicts", VERDICT_SCHEMA)
    return (rows.groupBy("source_file", "batch")
            .agg(F.min_by(F.struct("n_lines", "first_bad_line", "attempt"), "attempt").alias("_row"))
            .select("source_file", "batch", "_row.*"))


def verdict_report(store_dir: str, spark: SparkSession) -> DataFrame:
    """Per file: its lines so far, and whether all of them pass."""
    files = _file_batches(spark, store_dir).groupBy("source_file").agg(
        F.sum("n_lines").alias("n_lines"), F.min("first_bad_line").alias("first_bad_line"))
    accepted = F.col("first_bad_line").isNull()
    return files.select(
        "source_file", "n_lines", accepted.alias("accepted"),
        F.when(accepted, F.col("n_lines")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        "first_bad_line")


def loaded_patients(spark: SparkSession, store_dir: str) -> DataFrame:
    """The patient table a stream maintains: rows of files with no bad line."""
    attempts = _file_batches(spark, store_dir).select("batch", "attempt").distinct().collect()
    if not attempts:
        return spark.createDataFrame([], pt.TABLE_SCHEMA)
    lines = spark.read.schema(pt.TABLE_SCHEMA).parquet(
        *[f"{store_dir}/lines/batch={row['batch']}/attempt={row['attempt']}" for row in attempts])
    accepted = verdict_report(store_dir, spark).where("accepted").select("source_file")
    return lines.join(accepted, "source_file", "left_semi")


def host_counts(spark: SparkSession, store_dir: str, name: str = "host_counts") -> DataFrame:
    return newest_rows(batch_rows(spark, f"{store_dir}/{name}", HOST_COUNTS_SCHEMA), ["host", "window_start"])


def page_snapshot(spark: SparkSession, store_dir: str, name: str = "page_snapshot") -> DataFrame:
    return newest_rows(batch_rows(spark, f"{store_dir}/{name}", SNAPSHOT_SCHEMA), ["url"])


def ranking_upsert_stream(rows: DataFrame, year: int, store_dir: str, checkpoint: str,
                          label: str) -> StreamingQuery:
    """Apply each micro-batch of one ranking list to the warehouse.

    The warehouse merge (first row wins in the dimension, last row wins in the
    facts) runs per batch, ordered by row_seq, and is tagged so a replayed
    batch is applied once.
    """
    cleaner = co.clean_2024 if year == co.YEAR_2024 else co.clean_2023
    spark = rows.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        wh.load_warehouse(spark, store_dir, [(cleaner(batch), year)], tag=f"{label}{batch_id}")

    return (rows.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
