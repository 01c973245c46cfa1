"""Jobs that merge incremental loads of sales lines, including late-arriving data, into stored tables.

If a ``load`` ID is given, all lines in the data directory are treated as that load. Otherwise they are split by
``loaded_at`` into loads 1 and 2 and both are applied. Load IDs must increase. Loads are idempotent: an already applied
load is skipped, and reusing its ID with different data is rejected.
"""

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import (
    DAY,
    LINE_NO,
    LOADED_AT,
    QUANTITY,
    SERIES_KEY,
    SERIES_NAMES,
    START,
    named,
    get_columns_except,
)
from tillcast.errors import InputError, MissingInputError, require_columns
from tillcast.operators.cleaning import (
    drop_columns,
    parse_percentages,
    filter_valid_lines,
)
from tillcast.operators.daily import DateRange, get_date_range
from tillcast.operators.holidays import HolidayDays, prepare_calendar
from tillcast.operators.lookup import Lookup, filter_by_keys
from tillcast.operators.names import (
    CODE_TO_NAME_COLUMN,
    most_frequent,
    build_name_lookups,
)
from tillcast.operators.period_table import DailySales
from tillcast.operators.totals import (
    FIRST_LOAD,
    LINE_COUNT,
    RunningTotals,
    merge_action,
)
from tillcast.runtime import (
    checkpoint,
    run_concurrently,
    new_folder,
    create_local_dataframe,
)
from tillcast.settings import HistorySpec, PeriodGrid
from tillcast.sources.files import list_names
from tillcast.sources.stored_table import (
    TableLayout,
    StoredTable,
    compute_content_digest,
)
from tillcast.sources.tables import read_holidays, read_lines


def upsert_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load: int | None = None,
    second_load_from: str = "2025-07-01 15:00:00",
) -> DataFrame:
    """Upsert loads of sales lines into the stored daily totals, and return them with the latest load's merge action."""
    totals = RunningTotals((*SERIES_KEY, DAY))
    table = StoredTable(spark, output_dir or new_folder(spark), totals.layout())
    loads = _split_into_loads(read_lines(spark, data_dir), load, second_load_from)
    for load_id, lines in loads.items():
        valid_df = filter_valid_lines(lines).select(*SERIES_KEY, DAY, QUANTITY)
        table.add(
            load_id,
            totals.of_lines(valid_df, load_id),
            digest=compute_content_digest(valid_df),
        )
    return merge_action(table.read(), max(loads))


def refresh_period_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load: int | None = None,
    second_load_from: str = "2025-12-01 00:00:00",
    history: HistorySpec = HistorySpec(),
    grid: PeriodGrid = PeriodGrid(),
) -> DataFrame:
    """Incrementally refresh a stored period table from loads of sales lines.

    Returns the stored table, which matches a full rebuild; ``is_new`` flags the periods inserted by the latest load.
    """
    store = PeriodStore(spark, output_dir or new_folder(spark), history, grid)
    loads = _split_into_loads(read_lines(spark, data_dir), load, second_load_from)
    for load_id, lines in loads.items():
        store.refresh(load_id, lines, read_holidays(spark, data_dir))
    return (
        store.periods.read()
        .withColumn("is_new", F.col(FIRST_LOAD) == max(loads))
        .drop(FIRST_LOAD)
    )


def compact_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the table deltas in an incremental or streaming job's output directory. Only run between job runs."""
    table_paths = [
        tables_dir,
        *(f"{tables_dir}/{name}" for name in sorted(list_names(spark, tables_dir))),
    ]
    compacted = []
    for path in table_paths:
        table = StoredTable(spark, path)
        if table.delta_count:
            compacted.append((path, table.delta_count))
            table.compact()
    if not compacted:
        raise MissingInputError(f"Cannot find a stored table in {tables_dir}.")
    return create_local_dataframe(
        spark, compacted, "stored_table string, deltas_merged int"
    )


class PeriodStore:
    """A period table that supports incremental refresh.

    Also stores mergeable daily totals and name frequencies per code, so historical lines are never reread. Writes to
    each table are idempotent per load and the period table is written last, so an interrupted refresh is safe to rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: HistorySpec = HistorySpec(),
        grid: PeriodGrid = PeriodGrid(),
    ) -> None:
        self.periods = StoredTable(
            spark,
            f"{root}/periods",
            TableLayout((*SERIES_KEY, START), lookup_keys=SERIES_KEY),
        )
        self._spark = spark
        self._root = root
        self._history = history
        self._grid = grid

    def refresh(self, load: int, lines: DataFrame, holiday_dates: DataFrame) -> None:
        """Apply one load of raw lines.

        A late-arriving line can affect any period of its series through filled values and the promotion threshold.
        Every series in the load or renamed by it is therefore read and rebuilt, and only changed periods are written.
        A full rebuild happens only if the period boundaries, holidays or columns have changed.
        """
        require_columns(lines, [LINE_NO], "the sales lines")
        cleaned_df = parse_percentages(drop_columns(lines))
        valid_df = filter_valid_lines(cleaned_df).drop(*SERIES_NAMES)
        totals = RunningTotals(
            (*SERIES_KEY, DAY),
            get_columns_except(valid_df, (*SERIES_KEY, DAY, QUANTITY, LINE_NO)),
        )
        daily_table = self._add_days(load, valid_df, totals, cleaned_df)
        if self.periods.has_load(load):
            return
        code_cols = [
            code_col
            for code_col in SERIES_KEY
            if CODE_TO_NAME_COLUMN[code_col] in lines.columns
        ]
        name_counts = [
            _Spellings(self._spark, self._root, code_col) for code_col in code_cols
        ]
        run_concurrently(
            self._spark,
            *[partial(counts.add, load, cleaned_df) for counts in name_counts],
        )
        span = DateRange(
            *(day and dt.date.fromisoformat(day) for day in daily_table.notes["span"])
        )
        holidays = HolidayDays.of(prepare_calendar(holiday_dates, span))
        grid = self._grid.or_anchored_at(span.first)

        def build_periods(
            daily_totals: DataFrame, series_keys: DataFrame | None
        ) -> DataFrame:
            name_lookups = run_concurrently(
                self._spark,
                *[partial(counts.names, series_keys) for counts in name_counts],
            )
            sales = DailySales(
                totals.values(daily_totals).drop(LINE_COUNT),
                name_lookups,
                span,
                holidays,
            )
            return sales.period_table(self._history, grid).withColumn(
                FIRST_LOAD, F.lit(load).cast("long")
            )

        config = {
            "grid": [grid.days, str(grid.anchor)],
            "holidays": holidays.fingerprint,
            "lags": self._history.columns,
        }
        if config == self.periods.notes:
            changed = self._changed_series(valid_df, cleaned_df, name_counts)
            rebuilt = _flag_changed_periods(
                build_periods(daily_table.read_for(changed), changed),
                self.periods.read_for(changed),
            )
            self.periods.add(load, rebuilt.where("_differs").drop("_differs"), config)
        elif self.periods.delta_count:
            existing = self.periods.read().select(*SERIES_KEY, START, FIRST_LOAD)
            self.periods.replace(
                load,
                _flag_changed_periods(
                    build_periods(daily_table.read(), None), existing
                ).drop("_differs"),
                config,
            )
        else:
            self.periods.add(load, build_periods(daily_table.read(), None), config)

    def _add_days(
        self,
        load: int,
        valid_df: DataFrame,
        totals: RunningTotals,
        cleaned_df: DataFrame,
    ) -> StoredTable:
        """Add a load to the daily totals, tracking the overall date range in the table metadata to avoid a scan."""
        table = StoredTable(
            self._spark, f"{self._root}/days", totals.layout(SERIES_KEY)
        )
        digest = compute_content_digest(cleaned_df)
        if table.has_load(load, digest):
            return table
        if table.notes and not self.periods.has_load(table.notes["load"]):
            raise InputError(
                f"Load {table.notes['load']} was stopped half-way. Run it again before load {load}."
            )
        attributes = sorted(cleaned_df.columns)
        if table.notes.get("attributes", attributes) != attributes:
            raise InputError(
                f"The load has the attributes {attributes}, but the table has {table.notes['attributes']}."
            )
        bounds = [
            str(day)
            for day in (*get_date_range(valid_df), *table.notes.get("span", ()))
            if day
        ]
        metadata = {
            "load": load,
            "attributes": attributes,
            "span": [min(bounds, default=None), max(bounds, default=None)],
        }
        table.add(load, totals.of_lines(valid_df, load), metadata, digest)
        return table

    def _changed_series(
        self,
        valid_df: DataFrame,
        cleaned_df: DataFrame,
        name_counts: list["_Spellings"],
    ) -> DataFrame:
        """Return the series with new lines or a new name. Stored keys are scanned only if a code's name changed."""
        renamed = run_concurrently(
            self._spark,
            *[partial(counts.renamed_by, cleaned_df) for counts in name_counts],
        )
        renamed_series = [
            filter_by_keys(self.periods.read().select(*SERIES_KEY), codes)
            for codes in renamed
            if not codes.isEmpty()
        ]
        return checkpoint(
            reduce(
                DataFrame.union, renamed_series, valid_df.select(*SERIES_KEY)
            ).distinct()
        )


class _Spellings:
    """Stored line counts for each name variant of a store or item code, including null names."""

    def __init__(self, spark: SparkSession, root: str, code_col: str) -> None:
        self._code = code_col
        self._name = CODE_TO_NAME_COLUMN[code_col]
        layout = TableLayout(
            (code_col, self._name), {LINE_COUNT: f"sum({LINE_COUNT})"}, [code_col]
        )
        self._table = StoredTable(spark, f"{root}/{self._name}_counts", layout)

    def add(self, load: int, lines: DataFrame) -> None:
        self._table.add(load, self._count(lines))

    def names(self, series_keys: DataFrame | None) -> Lookup:
        """Return a lookup of the most frequent name for each code in ``series_keys``, or for all codes if None."""
        counts = (
            self._table.read()
            if series_keys is None
            else self._table.read_for(series_keys)
        )
        return build_name_lookups(counts, weight=LINE_COUNT)[0]

    def renamed_by(self, lines: DataFrame) -> DataFrame:
        """Return existing codes whose most frequent name was changed by ``lines``, which must be the last load added."""
        new_count = F.col(LINE_COUNT)
        old_count = F.col("before")
        adjustments = self._count(lines).withColumns(
            {"before": -new_count, LINE_COUNT: F.lit(0)}
        )
        counts = (
            self._table.read_for(adjustments)
            .withColumn("before", new_count)
            .unionByName(adjustments)
        )
        counts = counts.groupBy(self._code, self._name).agg(
            F.sum(new_count).alias(LINE_COUNT), F.sum(old_count).alias("before")
        )
        same_name = most_frequent(self._name, new_count).eqNullSafe(
            most_frequent(self._name, old_count)
        )
        codes = counts.groupBy(self._code).agg(
            ((F.sum(old_count) > 0) & ~same_name).alias("renamed")
        )
        return checkpoint(codes.where("renamed").select(self._code))

    def _count(self, lines: DataFrame) -> DataFrame:
        return (
            lines.dropna(subset=self._code)
            .groupBy(self._code, self._name)
            .agg(F.count("*").alias(LINE_COUNT))
        )


def _flag_changed_periods(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Flag new or changed periods in ``_differs``, preserving the ``first_load`` of existing periods."""
    row_struct = F.struct(
        [named(name) for name in get_columns_except(stored, [FIRST_LOAD])]
    )
    existing = stored.select(
        *SERIES_KEY,
        START,
        F.col(FIRST_LOAD).alias("_first_stored"),
        row_struct.alias("_stored"),
    )
    change_cols = {
        FIRST_LOAD: F.coalesce("_first_stored", FIRST_LOAD),
        "_differs": ~row_struct.eqNullSafe(F.col("_stored")),
    }
    joined = rebuilt.join(existing.hint("merge"), [*SERIES_KEY, START], "left")
    return joined.withColumns(change_cols).drop("_first_stored", "_stored")


def _split_into_loads(
    lines: DataFrame, load: int | None, second_load_from: str
) -> dict[int, DataFrame]:
    if load is not None:
        return {load: lines}
    require_columns(lines, [LOADED_AT], "the sales lines")
    is_second_load = F.col(LOADED_AT) >= F.lit(second_load_from).cast(
        lines.schema[LOADED_AT].dataType
    )
    return {1: lines.where(~is_second_load), 2: lines.where(is_second_load)}
