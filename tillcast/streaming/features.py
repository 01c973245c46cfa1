"""Streaming job that maintains the latest daily features for each series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.columns import DAY, QUANTITY, SERIES_KEY
from tillcast.operators.cleaning import filter_valid_lines
from tillcast.operators.daily import repartition_by_series
from tillcast.operators.features import LOOKBACK_DAYS, last_day_features
from tillcast.operators.totals import RunningTotals
from tillcast.runtime import checkpoint, new_folder
from tillcast.settings import HistorySpec
from tillcast.sources.stored_table import TableLayout, StoredTable
from tillcast.sources.tables import LINES_TABLE
from tillcast.streaming.feeds import StreamConfig, read_table_stream, run_micro_batches

_HISTORY_SPEC = HistorySpec()


def stream_latest_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain the lag, rolling and days-since-sale features for each series' latest day, ready for scoring.

    Each row also stores the lookback days its features depend on, so a batch reads only one row per affected series.
    A late-arriving return can cancel the last sale, making an arbitrarily old sale the most recent. All daily totals
    are therefore stored too, but are read only for series that receive late lines and end up with no recent sale.
    """
    root = output_dir or new_folder(spark)
    totals = RunningTotals((*SERIES_KEY, DAY))
    daily_table = StoredTable(
        spark, f"{root}/daily_totals", totals.layout(lookup_keys=SERIES_KEY)
    )
    features = StoredTable(
        spark,
        f"{root}/latest_features",
        TableLayout(SERIES_KEY, lookup_keys=SERIES_KEY),
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        updates = checkpoint(totals.of_lines(lines, batch_id))
        daily_table.add(batch_id, updates)
        if not features.has_load(batch_id):
            history = (
                _merge_daily_totals_with_history(
                    updates, features.read_for(updates), daily_table
                )
                if features.delta_count
                else updates
            )
            features.add(batch_id, last_day_features(history, _HISTORY_SPEC))

    run_micro_batches(
        filter_valid_lines(read_table_stream(spark, data_dir, LINES_TABLE, pace)),
        root,
        pace,
        process_batch,
    )
    return features.read().drop(LOOKBACK_DAYS)


def _merge_daily_totals_with_history(
    updates: DataFrame, features: DataFrame, daily_table: StoredTable
) -> DataFrame:
    """Merge a batch's daily totals with each series' lookback days, falling back to full history where needed.

    The lookback days cover the whole feature window, so a sale in that window is reliable and older days cannot affect
    the result. Without such a sale, the stored last sale remains valid unless the batch has lines for a day already
    covered. Those series are flagged ``in_doubt`` and reloaded from ``daily_table``.
    """
    lookback_df = features.select(
        *SERIES_KEY, F.inline(LOOKBACK_DAYS), F.col(DAY).alias("stored_until")
    )
    incoming_df = updates.select(
        *SERIES_KEY, DAY, QUANTITY, F.col(DAY).alias("arrived_for")
    )
    merged = (
        repartition_by_series(
            lookback_df.unionByName(incoming_df, allowMissingColumns=True)
        )
        .groupBy(*SERIES_KEY, DAY)
        .agg(
            F.sum(QUANTITY).alias(QUANTITY),
            *[F.max(name).alias(name) for name in ("stored_until", "arrived_for")],
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    stored_until = F.max("stored_until").over(series_window)
    last_sale = F.max(F.when(F.col(QUANTITY) > 0, F.col(DAY))).over(series_window)
    has_late_lines = (
        F.min("arrived_for").over(series_window) <= stored_until
    ).eqNullSafe(True)
    sold_recently = (
        F.datediff(stored_until, last_sale) <= _HISTORY_SPEC.depth
    ).eqNullSafe(True)
    flagged = checkpoint(
        merged.select(
            *SERIES_KEY,
            DAY,
            QUANTITY,
            (has_late_lines & ~sold_recently).alias("in_doubt"),
        )
    )
    resolved = flagged.where("NOT in_doubt").drop("in_doubt")
    to_reload = flagged.where("in_doubt")
    return (
        resolved
        if to_reload.isEmpty()
        else resolved.union(daily_table.read_for(to_reload).select(resolved.columns))
    )
