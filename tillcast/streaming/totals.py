"""Streaming jobs that incrementally update daily and period totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import DAY, END, LINE_NO, PERIOD_KEY, SERIES_KEY, START
from tillcast.functions.dates import period_end, period_start
from tillcast.operators.cleaning import find_invalid_lines, filter_valid_lines
from tillcast.operators.lookup import filter_by_keys
from tillcast.operators.totals import LINE_COUNT, RunningTotals
from tillcast.runtime import cached, run_concurrently, new_folder
from tillcast.settings import PERIOD_DAYS, PeriodGrid
from tillcast.sources import exports
from tillcast.sources.stored_table import TableLayout, StoredTable
from tillcast.sources.tables import EXPORTS_TABLE, LINES_TABLE
from tillcast.streaming.feeds import StreamConfig, read_table_stream, run_micro_batches


def stream_ingest_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Ingest the stores' CSV exports as they arrive and incrementally update daily totals.

    Redelivered files are deduplicated against a table of ingested ``file_id`` values, however late they arrive.
    Skipped files and invalid records are quarantined with a rejection reason.
    """
    output_root = output_dir or new_folder(spark)
    totals = RunningTotals((*SERIES_KEY, DAY))
    totals_table = StoredTable(spark, f"{output_root}/daily_totals", totals.layout())
    ingested_files_table = StoredTable(
        spark, f"{output_root}/ingested_files", TableLayout(lookup_keys=["file_id"])
    )
    quarantine_table = StoredTable(spark, f"{output_root}/quarantine")

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            # Detect duplicates by ID only. When there are few (the usual case), dropping them shuffles no file content.
            files_df = filter_by_keys(
                files_df, ingested_files_table.read_for(files_df), present=False
            )
        with cached(exports.parse_exports(files_df)) as parsed_df:
            run_concurrently(
                spark,
                lambda: quarantine_table.add(batch_id, exports.get_rejects(parsed_df)),
                lambda: totals_table.add(
                    batch_id, totals.of_lines(exports.good_records(parsed_df), batch_id)
                ),
            )
        # Mark files as ingested last, so that retrying an interrupted batch processes the same files.
        ingested_files_table.add(batch_id, files_df.select("file_id").distinct())

    run_micro_batches(
        read_table_stream(spark, data_dir, EXPORTS_TABLE, pace),
        output_root,
        pace,
        process_batch,
    )
    return totals.values(totals_table.read()).withColumnRenamed(
        LINE_COUNT, "record_count"
    )


def stream_collapse_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Aggregate a stream of sales lines into one row per store, item and day, quarantining invalid lines.

    Price and vendor take the day's first values in file order, regardless of arrival order.
    """
    output_root = output_dir or new_folder(spark)
    totals = RunningTotals((*SERIES_KEY, DAY), ("price_list", "vendor_name"))
    totals_table = StoredTable(spark, f"{output_root}/daily_totals", totals.layout())
    quarantine_table = StoredTable(spark, f"{output_root}/quarantine")

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: quarantine_table.add(
                batch_id, find_invalid_lines(lines_df).where("NOT is_usable")
            ),
            lambda: totals_table.add(
                batch_id, totals.of_lines(filter_valid_lines(lines_df), batch_id)
            ),
        )

    run_micro_batches(
        read_table_stream(
            spark, data_dir, LINES_TABLE, pace, (LINE_NO, *totals.attributes)
        ),
        output_root,
        pace,
        process_batch,
    )
    return totals.values(totals_table.read())


def stream_period_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    anchor: str = "2023-01-09",
    period_days: int = PERIOD_DAYS,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally aggregate demand per store, item and period. Late lines update the periods they belong to.

    The anchor date is a parameter because the earliest date in a stream cannot be known in advance.
    """
    output_root = output_dir or new_folder(spark)
    grid = PeriodGrid(period_days, anchor)
    totals = RunningTotals(PERIOD_KEY)
    totals_table = StoredTable(spark, f"{output_root}/period_totals", totals.layout())
    start_expr = period_start(F.col(DAY), grid)
    stream_df = filter_valid_lines(
        read_table_stream(spark, data_dir, LINES_TABLE, pace)
    )

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        totals_table.add(batch_id, totals.of_lines(lines_df, batch_id))

    run_micro_batches(
        stream_df.withColumns({START: start_expr, END: period_end(start_expr, grid)}),
        output_root,
        pace,
        process_batch,
    )
    return totals.values(totals_table.read())
