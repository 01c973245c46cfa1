"""Label and one-hot encoding of string features.

Item and vendor cardinality grows with the data, so a vocabulary is a DataFrame and is never collected to the driver.
Levels are ranked by a distributed sort, and encoding is a lookup join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import named, quote_identifier
from tillcast.errors import InputError
from tillcast.operators.lookup import Lookup, join_lookups, estimate_row_bytes
from tillcast.operators.ranking import add_global_row_number
from tillcast.sources.files import read_json, require_path, write_json
from tillcast.sources.tables import get_table_path

FLAG_POSITIONS = "flag_positions"
TRUE_FLAGS = "true_flags"
MAX_FLAG_COLUMNS = 2000

_LEVELS_SCHEMA = "column_name string, level string, code long"


def code_column(name: str) -> str:
    """Return the name of the label code column that ``Vocabulary.with_codes`` adds for ``name``."""
    return f"_code_of_{name}"


def unpivot_distinct_levels(
    df: DataFrame, columns: Sequence[str], group_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns into distinct (group columns, ``column_name``, ``level``) rows, including nulls."""
    level_structs = F.array(
        [
            F.struct(F.lit(name), named(name).cast("string").alias("level"))
            for name in columns
        ]
    )
    return df.select(
        *group_columns,
        F.inline(
            level_structs.cast("array<struct<column_name: string, level: string>>")
        ),
    ).distinct()


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table of (``column_name``, ``level``, ``code``), with each column's level count and size in bytes.

    A level's code is its zero-based rank in code point order. Null and unseen values map to the next unused code.
    """

    levels: DataFrame
    counts: Mapping[str, int]
    sizes: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Rank the distinct non-null values of all columns in one scan and one sort."""
        non_null_levels = unpivot_distinct_levels(df, columns).where(
            F.col("level").isNotNull()
        )
        ranked_df = add_global_row_number(
            non_null_levels, ["column_name", "level"], "position"
        )
        column_stats = ranked_df.groupBy("column_name").agg(
            F.min("position"), F.count("*"), F.sum(estimate_row_bytes(ranked_df))
        )
        offsets, counts, sizes = (dict.fromkeys(columns, 0) for _ in range(3))
        for name, offset, count, size in column_stats.collect():
            offsets[name], counts[name], sizes[name] = offset, count, size
        code = F.col("position") - _lookup_by_column_name(offsets)
        return cls(
            ranked_df.select("column_name", "level", code.alias("code")), counts, sizes
        )

    @property
    def flag_offsets(self) -> dict[str, int]:
        """The start offset of each column's one-hot flags. The first level of each column is dropped."""
        widths = (max(count - 1, 0) for count in self.counts.values())
        return dict(zip(self.counts, accumulate(widths, initial=0), strict=False))

    @property
    def flag_count(self) -> int:
        """The total number of one-hot flags across all columns."""
        return sum(max(count - 1, 0) for count in self.counts.values())

    def flags(self) -> DataFrame:
        """Return the ``position`` and name of every one-hot flag."""
        position = _lookup_by_column_name(self.flag_offsets) + F.col("code") - 1
        flag = F.concat_ws("_", "column_name", "level")
        return self.levels.where(F.col("code") > 0).select(
            position.alias("position"), flag.alias("flag")
        )

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add each column's label code as ``code_column(name)``, keeping the source column as a string."""
        string_df = df.withColumns(
            {name: named(name).cast("string") for name in self.counts}
        )
        joined_df = join_lookups(
            string_df, *[self._lookup(name) for name in self.counts]
        )
        return joined_df.withColumns(
            {
                code_column(name): F.coalesce(named(code_column(name)), F.lit(n))
                for name, n in self.counts.items()
            }
        )

    def encode_labels(self, df: DataFrame) -> DataFrame:
        """Replace each column with its label code."""
        encoded_df = self.with_codes(df).withColumns(
            {name: named(code_column(name)) for name in self.counts}
        )
        return encoded_df.drop(*map(code_column, self.counts))

    def encode_onehot(self, df: DataFrame) -> DataFrame:
        """Replace the columns with arrays of the positions and names of each row's active one-hot flags.

        The encoding is sparse because one column per level would not scale to thousands of items.
        """
        positions, names = [], []
        for name, offset in self.flag_offsets.items():
            code = named(code_column(name))
            has_flag = code.between(1, self.counts[name] - 1)
            positions.append(F.when(has_flag, code + (offset - 1)))
            names.append(F.when(has_flag, F.concat_ws("_", F.lit(name), named(name))))
        array_columns = {
            FLAG_POSITIONS: F.array_compact(F.array(positions).cast("array<long>")),
            TRUE_FLAGS: F.array_compact(F.array(names).cast("array<string>")),
        }
        return (
            self.with_codes(df)
            .withColumns(array_columns)
            .drop(*self.counts, *map(code_column, self.counts))
        )

    def encode_flag_columns(self, df: DataFrame) -> DataFrame:
        """Replace the columns with one boolean column per flag, for tools that need a dense matrix.

        Spark column names are case-insensitive, so a flag colliding with an earlier one is suffixed with its position.
        """
        if self.flag_count > MAX_FLAG_COLUMNS:
            raise InputError(
                f"{self.flag_count} flags are too many for a column each; use the lists of true flags."
            )
        columns: dict[str, Column] = {}
        for position, flag in sorted(self.flags().collect()):
            while flag.lower() in columns:
                flag = f"{flag}_{position}"
            columns[flag.lower()] = F.expr(
                f"array_contains({FLAG_POSITIONS}, {position}) AS {quote_identifier(flag)}"
            )
        return (
            self.encode_onehot(df)
            .select("*", *columns.values())
            .drop(FLAG_POSITIONS, TRUE_FLAGS)
        )

    def save(self, directory: str) -> Vocabulary:
        """Write the levels and their metadata to a directory, and return the vocabulary reloaded from it."""
        spark = self.levels.sparkSession
        self.levels.write.parquet(get_table_path(directory, "vocabulary"))
        write_json(
            spark,
            f"{directory}/vocabulary.json",
            {"counts": self.counts, "sizes": self.sizes},
        )
        return self.load(spark, directory)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Vocabulary:
        """Load a vocabulary written by ``save``."""
        path = require_path(
            spark, get_table_path(directory, "vocabulary"), "the saved vocabulary"
        )
        levels = spark.read.schema(_LEVELS_SCHEMA).parquet(path)
        return cls(
            levels,
            **read_json(spark, f"{directory}/vocabulary.json", "the saved vocabulary"),
        )

    def _lookup(self, name: str) -> Lookup:
        column_levels = self.levels.where(F.col("column_name") == name)
        lookup_df = column_levels.select(
            F.col("level").alias(name), F.col("code").alias(code_column(name))
        )
        return Lookup(lookup_df, [name], self.sizes[name])


def _lookup_by_column_name(values_by_column: Mapping[str, int]) -> Column:
    """Look up each row's ``column_name`` in a map literal built from ``values_by_column``."""
    map_expr = F.create_map(
        [F.lit(element) for entry in values_by_column.items() for element in entry]
    )
    return map_expr.cast("map<string, long>")[F.col("column_name")]
