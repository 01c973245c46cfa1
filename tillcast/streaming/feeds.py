"""Schemas for the streaming sources, and helpers for reading them and running streaming queries."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillcast.settings import HistorySpec
from tillcast.sources import tables
from tillcast.sources.files import require_path

SCHEMAS = {
    tables.LINES_TABLE: """
        line_no long, loaded_at timestamp_ntz, sale_date string,
        site_no long, site_name string, item_no long, item_name string, vendor_no long, vendor_name string,
        quantity double, price_list double,
        periodic_disc_percentage string, periodic_disc_cc_percentage string, discount_tambahan_percentage double
    """,
    tables.EXPORTS_TABLE: "file_id long, file_name string, received_at timestamp_ntz, csv_text string",
    tables.FORECASTS_TABLE: """
        site_no long, item_no long, start_date date, end_date date,
        kind string, actual_quantity double, predicted_quantity double
    """,
    tables.PERIODS_TABLE: f"""
        site_no long, item_no long, start_date date, end_date date, quantity double,
        site_name string, item_name string, vendor_name string, price_list double,
        periodic_disc_percentage double, periodic_disc_cc_percentage double, discount_tambahan_percentage double,
        {", ".join(f"{name} double" for name in HistorySpec().columns)}, days_since_last_sale double,
        is_holiday boolean, holiday_name string, days_to_next_holiday int, days_since_last_holiday int,
        cal_month int, iso_week int, cal_year int, is_payday_window boolean, is_promo int
    """,
}


@dataclass(frozen=True)
class StreamConfig:
    """Batch size and trigger settings for a stream.

    A backlog is processed ``files_per_batch`` files at a time, so an interruption loses at most one batch of work. With
    an ``interval`` such as ``"5 minutes"`` the stream keeps running; without one it stops once it has caught up.
    """

    files_per_batch: int = 1000
    interval: str | None = None


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    pace: StreamConfig,
    required_columns: Iterable[str] = (),
) -> DataFrame:
    """Read a table as a stream of the files arriving in its folder.

    A schema column missing from the files would silently read as null, so existing files are checked for the required
    columns first.
    """
    path = require_path(
        spark, tables.get_table_path(data_dir, table), f"the feed {table}"
    )
    if not spark.read.schema(SCHEMAS[table]).parquet(path).isEmpty():
        tables.read_table(spark, data_dir, table, required_columns)
    # The file stream source rejects a direct path to a single file, but accepts a glob that matches only that file.
    pattern = tables.get_table_path(data_dir, "{" + table + "}")
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", pace.files_per_batch)
        .parquet(pattern)
    )


def run_micro_batches(
    stream: DataFrame,
    root: str,
    pace: StreamConfig,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each new micro-batch and its ID, blocking until the query terminates.

    The query resumes from the checkpoint in ``root``. On restart, an interrupted batch is replayed with the same ID.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch)
    query = (
        writer.option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
