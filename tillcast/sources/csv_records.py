"""Read and number records from CSV files of any size in parallel, with support for multiline fields.

Spark's CSV reader cannot split a file across tasks if fields contain line breaks, so this module reads files as blocks
of text lines. A line break ends a record only outside quotes, so each block is scanned for both possible initial quote
states. A pass over one summary row per block then resolves the actual state and the record number offsets.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.functions.csv_text import ends_in_quotes
from tillcast.operators.lookup import Lookup, join_lookups
from tillcast.runtime import materialize

_BLOCK_KEY = ("file_id", "block")
# Array columns are indexed by initial quote state: 0 is outside quotes, 1 is inside quotes.
_INITIAL_QUOTE_STATES = (0, 1)


def read_records(
    spark: SparkSession, path: str, **options: str | bool
) -> tuple[DataFrame, DataFrame]:
    """Return each file's ``header_line`` (null if missing) and each data ``record`` with its 1-based ``record_no``.

    ``file_id`` is the file path. Empty lines and a byte order mark are ignored. ``options`` go to the text reader.
    """
    lines = materialize(_scan_lines(spark.read.text(path, lineSep="\n", **options)))
    block_lookup = Lookup.measure(_compute_block_start_states(lines), _BLOCK_KEY)
    start_state = F.col("starts_open")
    numbered_df = join_lookups(lines, block_lookup).select(
        "file_id",
        (F.col("earlier_records") + F.col("begun")[start_state] - 1).alias("record_no"),
        F.struct("block", "position", "line").alias("part"),
        (
            F.col("open_before")[start_state] + F.col("open_after")[start_state] == 0
        ).alias("is_whole"),
    )
    single_line_df = numbered_df.where(
        F.col("is_whole") & ~_is_empty("part.line")
    ).select("file_id", "record_no", "part.line")
    joined_lines = F.array_join(F.sort_array(F.collect_list("part"))["line"], "\n")
    multiline_df = (
        numbered_df.where(~F.col("is_whole"))
        .groupBy("file_id", "record_no")
        .agg(joined_lines.alias("line"))
    )
    line = F.col("line")
    record = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    records = single_line_df.union(multiline_df).select(
        "file_id", "record_no", record.alias("record")
    )
    headers = records.where(F.col("record_no") == 0).select(
        "file_id", F.col("record").alias("header_line")
    )
    files = block_lookup.table.select("file_id").distinct()
    return files.join(headers, "file_id", "left"), records.where(F.col("record_no") > 0)


def _scan_lines(text_df: DataFrame) -> DataFrame:
    """Compute the quote state before and after each line, and a running count of record starts within its block."""
    line = F.col("value")
    lines = text_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        line.alias("line"),
        F.array(
            [
                ends_in_quotes(line, bool(state)).cast("int")
                for state in _INITIAL_QUOTE_STATES
            ]
        ).alias("effect"),
    )
    window = Window.partitionBy(*_BLOCK_KEY).orderBy("position")
    record_starts = [
        (F.col("open_before")[state] == 0) & ~_is_empty("line")
        for state in _INITIAL_QUOTE_STATES
    ]
    record_counts = F.array(
        [
            F.count_if(is_start).over(_cumulative_window(window))
            for is_start in record_starts
        ]
    )
    return _with_quote_states(lines, window).withColumn("begun", record_counts)


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Return each block's initial quote state and the number of records that start before it in the file."""
    aggregates = F.max_by("open_after", "position").alias("effect"), F.max_by(
        "begun", "position"
    ).alias("begun")
    window = Window.partitionBy("file_id").orderBy("block")
    blocks = _with_quote_states(lines.groupBy(*_BLOCK_KEY).agg(*aggregates), window)
    start_state = F.col("open_before")[0]
    record_offset = (
        F.sum(F.col("begun")[start_state]).over(_cumulative_window(window))
        - F.col("begun")[start_state]
    )
    return blocks.select(
        *_BLOCK_KEY,
        start_state.alias("starts_open"),
        record_offset.alias("earlier_records")
    )


def _with_quote_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose each row's ``effect`` (its end state for each start state) into ``open_before`` and ``open_after``.

    A row preserves the quote state, toggles it or resets it to a fixed value. The current state is therefore the value
    at the last reset, inverted once for each toggle since.
    """
    from_outside, from_inside = (
        F.col("effect")[state] for state in _INITIAL_QUOTE_STATES
    )
    df = df.withColumn(
        "flips", F.count_if(from_outside > from_inside).over(_cumulative_window(window))
    )
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside + F.col("flips")), True
    ).over(_cumulative_window(window))
    open_after = [
        ((F.coalesce(last_reset, F.lit(state)) + F.col("flips")) % 2).cast("int")
        for state in _INITIAL_QUOTE_STATES
    ]
    open_before = F.coalesce(
        F.lag("open_after").over(window), F.lit(list(_INITIAL_QUOTE_STATES))
    )
    return (
        df.withColumn("open_after", F.array(open_after))
        .withColumn("open_before", open_before)
        .drop("effect", "flips")
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _is_empty(line_col: str) -> Column:
    return F.col(line_col).isin("", "\r")
