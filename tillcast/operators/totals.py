"""Running totals that can be merged in any order, so late-arriving lines give the same result as a full recompute."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import LINE_NO, QUANTITY, named, quote_identifier
from tillcast.sources.stored_table import TableLayout

LINE_COUNT = "line_count"
FIRST_LOAD = "first_load"
LAST_LOAD = "last_load"


@dataclass(frozen=True)
class RunningTotals:
    """Per-key aggregates: quantity, line count, first and last load ID, and each attribute's first non-null value.

    Each attribute is stored with its source ``line_no``, so the first value follows line order, not arrival order.
    """

    keys: Sequence[str]
    attributes: Sequence[str] = ()

    def of_lines(self, lines: DataFrame, load: int) -> DataFrame:
        """Aggregate one load's valid lines by key."""
        line_nos = {
            _source_line_column(name): F.when(named(name).isNotNull(), F.col(LINE_NO))
            for name in self.attributes
        }
        load_id = F.lit(load).cast("long")
        counters = {LINE_COUNT: F.lit(1), FIRST_LOAD: load_id, LAST_LOAD: load_id}
        aggregates = [
            F.expr(sql_expr).alias(name)
            for name, sql_expr in self._aggregates().items()
        ]
        return (
            lines.withColumns(counters | line_nos).groupBy(*self.keys).agg(*aggregates)
        )

    def layout(self, lookup_keys: Sequence[str] = ()) -> TableLayout:
        """Return the layout of a stored table that merges totals across loads."""
        return TableLayout(self.keys, self._aggregates(), lookup_keys)

    def values(self, totals: DataFrame) -> DataFrame:
        """Return the totals without the merge metadata columns."""
        return totals.select(
            *self.keys, QUANTITY, LINE_COUNT, *[named(name) for name in self.attributes]
        )

    def _aggregates(self) -> dict[str, str]:
        return {
            QUANTITY: f"coalesce(sum({QUANTITY}), 0D)",
            LINE_COUNT: f"sum({LINE_COUNT})",
            FIRST_LOAD: f"min({FIRST_LOAD})",
            LAST_LOAD: f"max({LAST_LOAD})",
            **{
                name: f"min_by({quote_identifier(name)}, {quote_identifier(_source_line_column(name))})"
                for name in self.attributes
            },
            **{
                _source_line_column(
                    name
                ): f"min({quote_identifier(_source_line_column(name))})"
                for name in self.attributes
            },
        }


def merge_action(totals: DataFrame, load: int) -> DataFrame:
    """Label each row as ``kept``, ``inserted`` or ``updated`` by ``load``, which must be the latest load."""
    action = (
        F.when(F.col(LAST_LOAD) < load, "kept")
        .when(F.col(FIRST_LOAD) == load, "inserted")
        .otherwise("updated")
    )
    return totals.withColumn("merge_action", action).drop(FIRST_LOAD, LAST_LOAD)


def _source_line_column(attribute: str) -> str:
    return f"_line_of_{attribute}"
