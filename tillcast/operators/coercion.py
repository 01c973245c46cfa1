"""Numeric type coercion for external feature sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import named
from tillcast.functions.parsing import is_plain_decimal, parse_decimal
from tillcast.operators.encoding import code_column, unpivot_distinct_levels
from tillcast.operators.lookup import Lookup, join_lookups
from tillcast.operators.ranking import add_global_row_number
from tillcast.sources.files import read_json, write_json
from tillcast.sources.tables import read_table, get_table_path


@dataclass(frozen=True)
class NumericCoercer:
    """Converts string features to numbers, using one mapping per group for both train and test rows.

    A column whose fitted values are all plain decimals is parsed as numeric, and unparseable values become null. Other
    columns are label-encoded from 0 in code point order, with null and unseen values mapped to the next unused code.
    """

    features: Sequence[str]
    text: Sequence[str]
    group: str
    level_counts: Lookup
    codes: Lookup

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], group_column: str
    ) -> NumericCoercer:
        """Infer per group whether each string feature is numeric or categorical, and assign category codes."""
        string_columns = [
            name for name in features if dict(df.dtypes)[name] == "string"
        ]
        level = F.col("level")
        keys = [group_column, "column_name"]
        levels = add_global_row_number(
            unpivot_distinct_levels(df, string_columns, [group_column]).dropna(
                subset="level"
            ),
            [*keys, level],
            "position",
        )
        column_stats = levels.groupBy(*keys).agg(
            F.bool_and(is_plain_decimal(level)).alias("is_numeric"),
            F.count(level).alias("level_count"),
            F.min("position").alias("start"),
        )
        categorical_lookup = Lookup.measure(
            column_stats.where(~F.col("is_numeric")).drop("is_numeric"), keys
        )
        codes = join_lookups(levels, categorical_lookup).select(
            *keys, level, (F.col("position") - F.col("start")).alias("code")
        )
        return cls(
            features,
            string_columns,
            group_column,
            categorical_lookup,
            Lookup.measure(codes.dropna(subset="code"), [*keys, "level"]),
        )

    def categories(self) -> DataFrame:
        """Return the group, column name and level count of each categorical feature."""
        return self.level_counts.table.select(self.group, "column_name", "level_count")

    def apply(self, df: DataFrame) -> DataFrame:
        """Convert every feature to double. Booleans become 0 and 1."""
        joined_df = join_lookups(
            df, *[lookup for name in self.text for lookup in self._lookups(name)]
        )
        feature_exprs = {name: named(name) for name in self.features} | {
            name: F.coalesce(
                named(code_column(name)),
                named(_count_column(name)),
                parse_decimal(named(name)),
            )
            for name in self.text
        }
        numeric_df = joined_df.withColumns(
            {name: expr.cast("double") for name, expr in feature_exprs.items()}
        )
        return numeric_df.drop(
            *map(code_column, self.text), *map(_count_column, self.text)
        )

    def save(self, directory: str) -> None:
        """Write the fitted state required by ``apply`` to a directory."""
        self.categories().write.parquet(get_table_path(directory, "category_columns"))
        self.codes.table.write.parquet(get_table_path(directory, "category_codes"))
        metadata = {
            "features": list(self.features),
            "text": list(self.text),
            "group": self.group,
        }
        write_json(
            self.codes.table.sparkSession, f"{directory}/coercion.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> NumericCoercer:
        """Load a coercer written by ``save``."""
        metadata = read_json(
            spark, f"{directory}/coercion.json", "the saved text conversions"
        )
        keys = [metadata["group"], "column_name"]
        level_counts = Lookup.measure(
            read_table(spark, directory, "category_columns"), keys
        )
        codes = Lookup.measure(
            read_table(spark, directory, "category_codes"), [*keys, "level"]
        )
        return cls(**metadata, level_counts=level_counts, codes=codes)

    def _lookups(self, name: str) -> list[Lookup]:
        counts, codes = (
            lookup.table.where(F.col("column_name") == name)
            for lookup in (self.level_counts, self.codes)
        )
        counts = counts.select(
            self.group, F.col("level_count").alias(_count_column(name))
        )
        codes = codes.select(
            self.group,
            F.col("level").alias(name),
            F.col("code").alias(code_column(name)),
        )
        return [
            replace(self.level_counts, table=counts, keys=[self.group]),
            replace(self.codes, table=codes, keys=[self.group, name]),
        ]


def _count_column(name: str) -> str:
    return f"_levels_of_{name}"
