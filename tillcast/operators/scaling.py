"""Min-max, standard and robust scaling of numeric features.

MLlib's scalers are not used because their results differ: they map a constant column to 0.5, use the sample standard
deviation and do not interpolate quartiles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import named, quote_identifier
from tillcast.errors import require_choice
from tillcast.operators.quantiles import exact_quantiles, unpivot_numeric_columns
from tillcast.operators.roles import aggregate_per_column
from tillcast.sources.files import read_json, write_json

MINMAX, STANDARD, ROBUST = SCALERS = ("minmax", "standard", "robust")
QUARTILES = (0.25, 0.5, 0.75)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_SKETCH_ACCURACY = 5000


class Scale(NamedTuple):
    """Scaling parameters for one column, applied as (x - center) / spread."""

    center: float
    spread: float


@dataclass(frozen=True)
class Scaler:
    """Fitted scaling parameters per column. Columns that had no non-null values map to None."""

    kind: str
    scales: Mapping[str, Scale | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], kind: str = ROBUST) -> Scaler:
        """Fit on the non-null values of each column. A spread of zero is replaced with 1."""
        require_choice(kind, SCALERS, "scaler")
        if kind == ROBUST:
            return cls.from_quartiles(columns, exact_quantiles(df, columns, QUARTILES))
        scales: dict[str, Scale | None] = dict.fromkeys(columns)
        statistics = (
            F.min("value"),
            F.max("value"),
            F.avg("value"),
            F.stddev_pop("value"),
        )
        summary_df = (
            unpivot_numeric_columns(df, columns).groupBy("column").agg(*statistics)
        )
        for index, low, high, mean, stddev in summary_df.collect():
            center, spread = (
                (low, high - low) if kind == MINMAX or low == high else (mean, stddev)
            )
            scales[columns[index]] = Scale(center, spread or 1.0)
        return cls(kind, scales)

    @classmethod
    def from_quartiles(
        cls, columns: Sequence[str], quartiles: Mapping[str, Sequence[float]]
    ) -> Scaler:
        """Build a robust scaler from precomputed quartiles, using the median and interquartile range."""
        scales = {
            name: Scale(median, (upper - lower) or 1.0)
            for name, (lower, median, upper) in quartiles.items()
        }
        return cls(ROBUST, {name: scales.get(name) for name in columns})

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace columns with their scaled values, preserving nulls. Columns fitted without values become all null."""
        sql_exprs = {
            name: (
                f"({quote_identifier(name)} - {scale.center}D) / {scale.spread}D"
                if scale
                else "double(NULL)"
            )
            for name, scale in self.scales.items()
        }
        return df.withColumns(
            {name: F.expr(sql_expr) for name, sql_expr in sql_exprs.items()}
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the scaling parameters to ``scaler.json`` in the given directory."""
        scales = {
            name: scale and scale._asdict() for name, scale in self.scales.items()
        }
        write_json(
            spark, f"{directory}/scaler.json", {"kind": self.kind, "scales": scales}
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Scaler:
        """Load a scaler written by ``save``."""
        state = read_json(spark, f"{directory}/scaler.json", "the saved scaler")
        return cls(
            state["kind"],
            {name: scale and Scale(**scale) for name, scale in state["scales"].items()},
        )


def approximate_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's non-null count, approximate quartiles and spread in a single scan."""
    probabilities = F.lit(list(QUARTILES))

    def build_aggs(name: str) -> list[Column]:
        return [
            F.count(named(name)),
            F.percentile_approx(
                named(name).cast("double"), probabilities, _SKETCH_ACCURACY
            ),
        ]

    q1, q2, q3 = (F.col("quartiles")[index] for index in range(3))
    spread = F.when(q3 == q1, 1.0).otherwise(q3 - q1)
    return aggregate_per_column(
        df, columns, build_aggs, ("feature", "filled_rows", "quartiles")
    ).select(
        "feature",
        "filled_rows",
        q1.alias("q1"),
        q2.alias("q2"),
        q3.alias("q3"),
        spread.alias("spread"),
    )
