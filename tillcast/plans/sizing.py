"""Low-cost estimates for sizing a run. Each uses mergeable sketches, so only the sketches are shuffled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import DAY, END, ITEM, SERIES_KEY, START
from tillcast.functions.aggregates import estimate_distinct
from tillcast.functions.dates import period_end, period_start
from tillcast.operators import roles
from tillcast.operators.cleaning import filter_valid_lines
from tillcast.operators.daily import get_date_range
from tillcast.operators.scaling import Scaler, approximate_quartiles
from tillcast.settings import PERIOD_DAYS, PeriodGrid
from tillcast.sources.outputs import publish
from tillcast.sources.tables import read_lines, read_periods


def approx_scaler_quartiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the robust scaler from approximate quartiles in a single scan, and save it for ``Scaler.load``."""
    periods = read_periods(spark, data_dir)
    numeric_cols = roles.numeric_features(periods)
    with publish(spark, output_dir) as output:
        estimates = output.write_table(
            "quartiles", approximate_quartiles(periods, numeric_cols)
        )
        quartiles = {
            row.feature: (row.q1, row.q2, row.q3)
            for row in estimates.collect()
            if row.filled_rows
        }
        Scaler.from_quartiles(numeric_cols, quartiles).save(spark, output.folder)
    return estimates


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each series key and string column, to choose between one-hot and label encoding."""
    periods = read_periods(spark, data_dir)
    return roles.estimate_levels(periods, [*SERIES_KEY, *roles.text_features(periods)])


def approx_active_series(
    spark: SparkSession, data_dir: str, *, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Count sales lines and estimate active series and items per period. A sudden drop indicates a missing feed."""
    lines = filter_valid_lines(read_lines(spark, data_dir))
    grid = PeriodGrid(period_days).or_anchored_at(get_date_range(lines).first)
    return lines.groupBy(period_start(F.col(DAY), grid).alias(START)).agg(
        period_end(F.col(START), grid).alias(END),
        F.count("*").alias("line_count"),
        estimate_distinct(F.struct(*SERIES_KEY)).alias("active_series"),
        estimate_distinct(F.col(ITEM)).alias("active_items"),
    )
