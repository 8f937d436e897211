"""Continuous loads of arriving web fact rows with Structured Streaming.

The fact lands as Parquet files in a folder; :func:`fact_stream` reads the
files matching a name pattern as a stream and conforms each row exactly as
the batch warehouse does.  Every job keeps its progress in a checkpoint folder
on shared storage: after a stop, a restart with the same checkpoint continues
with the files not yet committed, and a micro-batch that was running when the
job stopped is replayed with the same batch id.

Sinks are written so that a replay is harmless:

* :func:`incremental_fact_load` merges each micro-batch into a fact table
  keyed by ``sales_key`` (see :mod:`starloom.operators.merge`), adding
  to the key buckets the batch touches; batch ``b`` writes table version
  ``b + 1``, and a replayed batch whose version is already committed is
  skipped.
* The aggregating jobs keep their running totals in Spark's state store and
  write the complete result of each micro-batch as table version ``b + 1``.
  No watermark is set, because a row must count however late it arrives; the
  state is one row per sale date or per (hour, channel), which grows with the
  calendar, not with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.parsing import date_from_key
from starloom.operators.conform import RAW_WEB_SALES_FACT_SCHEMA, WEB_SALES_FACT, conform
from starloom.operators.merge import merge_latest
from starloom.plans.web_reference import CONFORMED_WEB, duck_date_from_key
from starloom.sources.shared import dataset_folder
from starloom.sources.store import KeyedTable, VersionedTable

FACT_FILE_PATTERN = "web_sales_fact*.parquet"


def fact_stream(spark: SparkSession, folder: str, pattern: str = FACT_FILE_PATTERN,
                max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Conformed web fact rows of the Parquet files in ``folder`` matching ``pattern``, as a stream.

    With ``recursive`` the files may sit in sub-folders of ``folder`` (for
    example one per arrival day); folder names are not read as columns.  The
    raw schema is fixed, so the folder may start empty.
    """
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": str(recursive).lower()}
    reader = spark.readStream.schema(RAW_WEB_SALES_FACT_SCHEMA).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(folder), WEB_SALES_FACT)


def run_until_caught_up(stream_writer) -> None:
    """Process the files present in micro-batches, then stop. A failed batch raises."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming job failed: {error}")


def _run(stream_writer, every: str | None) -> StreamingQuery | None:
    """Run until caught up with the files present (``every`` None), or start a
    continuous query that triggers at that interval and return its handle."""
    if every is not None:
        return stream_writer.trigger(processingTime=every).start()
    run_until_caught_up(stream_writer)
    return None


def incremental_fact_load(stream: DataFrame, table: KeyedTable, checkpoint: str,
                          every: str | None = None) -> DataFrame | StreamingQuery:
    """Merge arriving fact rows into ``table`` by its key (latest loaded_at wins).

    By default the job runs until it has caught up with the files present and
    returns the stored table; with ``every`` (for example ``"5 minutes"``) it
    keeps running and returns the streaming query.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_latest(table, batch, "loaded_at", table_version=batch_id + 1)

    query = _run(stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint),
                 every)
    if query is not None:
        return query
    stored = table.read()
    if stored is None:
        raise RuntimeError("the stream delivered no rows")
    return stored


def _complete_result_sink(aggregated: DataFrame, table: VersionedTable, checkpoint: str,
                          every: str | None) -> DataFrame | StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        current = table.current_version()
        if current is not None and current >= batch_id + 1:
            return
        table.write_version(batch, batch_id + 1)

    query = _run(aggregated.writeStream.outputMode("complete").foreachBatch(write_batch)
                 .option("checkpointLocation", checkpoint), every)
    if query is not None:
        return query
    stored = table.read()
    if stored is None:
        raise RuntimeError("the stream delivered no rows")
    return stored


def daily_sales(stream: DataFrame) -> DataFrame:
    """Running line count and sales per sale date (date_key as yyyyMMdd; invalid keys give NULL)."""
    return stream.groupBy(date_from_key(F.col("date_key")).alias("sale_date")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("sales_amount").cast("double").alias("sales"))


def streaming_daily_sales(stream: DataFrame, table: VersionedTable, checkpoint: str,
                          every: str | None = None) -> DataFrame | StreamingQuery:
    """Keep per-sale-date totals up to date as rows arrive, late rows included.

    Returns the final totals once caught up, or the running query with ``every``.
    """
    out = _complete_result_sink(daily_sales(stream), table, checkpoint, every)
    return out if isinstance(out, StreamingQuery) else out.select("sale_date", "line_count", "sales")


DAILY_SALES_SQL = CONFORMED_WEB + f"""
SELECT {duck_date_from_key('date_key')} AS sale_date, COUNT(*) AS line_count, SUM(sales_amount) AS sales
FROM f GROUP BY 1
"""


def arrival_windows(stream: DataFrame) -> DataFrame:
    """Running line count and sales per UTC hour of arrival and web channel."""
    hour = F.window(F.col("loaded_at"), "1 hour")
    return stream.groupBy(hour.alias("w"), "web_channel_key").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("sales_amount").cast("double").alias("sales")) \
        .select(F.col("w.start").alias("window_start"), "web_channel_key", "line_count", "sales")


def streaming_arrival_windows(stream: DataFrame, table: VersionedTable, checkpoint: str,
                              every: str | None = None) -> DataFrame | StreamingQuery:
    """Hourly arrival volume and sales per channel as rows arrive.

    Returns the final totals once caught up, or the running query with ``every``.
    """
    out = _complete_result_sink(arrival_windows(stream), table, checkpoint, every)
    if isinstance(out, StreamingQuery):
        return out
    return out.select("window_start", "web_channel_key", "line_count", "sales")


ARRIVAL_WINDOWS_SQL = CONFORMED_WEB + """
SELECT CAST(time_bucket(INTERVAL 1 HOUR, loaded_at) AS TIMESTAMPTZ) AS window_start, web_channel_key,
       COUNT(*) AS line_count, SUM(sales_amount) AS sales
FROM f GROUP BY 1, 2
"""


def landing_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The conformed fact stream of a landing folder that holds arriving files in sub-folders."""
    return fact_stream(spark, landing, "*.parquet", files_per_batch, recursive=True)


# ---------------------------------------------------------------- jobs

def _progress(spark: SparkSession, name: str, landing: str) -> tuple[str, str]:
    """Table and checkpoint of a job over one landing folder: every run of it comes back to them."""
    base = dataset_folder(spark, f"streams/{name}", landing)
    return f"{base}/table", f"{base}/checkpoint"


def incremental_fact_stream_load_job(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Load the files that have landed since the last run, also when that run was stopped midway."""
    path, checkpoint = _progress(spark, "web_sales_fact_latest", landing)
    return incremental_fact_load(landing_stream(spark, landing, files_per_batch), KeyedTable(spark, path, "sales_key"), checkpoint)


def streaming_daily_sales_job(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    path, checkpoint = _progress(spark, "daily_sales", landing)
    return streaming_daily_sales(landing_stream(spark, landing, files_per_batch), VersionedTable(spark, path), checkpoint)


def streaming_arrival_windows_job(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    path, checkpoint = _progress(spark, "arrival_windows", landing)
    return streaming_arrival_windows(landing_stream(spark, landing, files_per_batch), VersionedTable(spark, path), checkpoint)
