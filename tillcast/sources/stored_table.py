"""A Parquet table that applies each numbered load exactly once, at a cost that depends only on the load's size.

Each load is written as a delta: a new output version containing only that load's rows, with a report listing the
versions that now make up the table. Until the report is committed, readers and retries see the previous snapshot. Rows
with the same key are merged on read, or permanently during compaction.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.columns import named, get_columns_except
from tillcast.errors import InputError, MissingInputError
from tillcast.operators.lookup import filter_by_keys
from tillcast.sources.outputs import Output, find_latest, publish

# Number of same-tier deltas compacted into one delta of the next tier. This keeps write amplification logarithmic.
DELTAS_PER_TIER = 16

_NUM_BUCKETS = 2**13
_BUCKET, _VERSION = "_bucket", "_version"


@dataclass(frozen=True)
class TableLayout:
    """Merge and lookup configuration for a table.

    Rows with equal ``keys`` are merged using the SQL ``aggregates`` for the other columns, or by keeping the latest row
    if there are no aggregates. Without keys, the table is append-only. Files are sorted by a hash bucket of
    ``lookup_keys``, so selective lookups can skip unrelated row groups.
    """

    keys: Sequence[str] = ()
    aggregates: Mapping[str, str] = field(default_factory=dict)
    lookup_keys: Sequence[str] = ()


class StoredTable:
    """A snapshot of the table in ``root``, plus any loads applied through this instance.

    An existing table keeps the ``layout`` it was created with.
    """

    def __init__(
        self, spark: SparkSession, root: str, layout: TableLayout = TableLayout()
    ) -> None:
        initial_metadata = {
            "layout": asdict(layout),
            "deltas": [],
            "loads": [],
            "digests": {},
            "notes": {},
        }
        self._spark = spark
        self._current = find_latest(spark, root) or Output(
            spark, root, 0, initial_metadata
        )
        if "layout" not in self._current.facts:
            raise InputError(
                f"{root} holds an output that is not a table of deltas; use a new folder."
            )
        self._layout = TableLayout(**self._current.facts["layout"])

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata from the last load describing how the rows were produced."""
        return self._current.facts["notes"]

    @property
    def delta_count(self) -> int:
        """The number of deltas to merge on read; 0 before the first load."""
        return len(self._deltas)

    def has_load(self, load: int, digest: str | None = None) -> bool:
        """Return whether this load has already been applied.

        Raises ``InputError`` if it was stored with a different ``digest`` (see ``compute_content_digest``).
        """
        if digest and self._current.facts["digests"].get(str(load), digest) != digest:
            raise InputError(
                f"Load {load} of {self._current.root} had other rows. Give new rows a new load number."
            )
        return any(
            first <= load <= last for first, last in self._current.facts["loads"]
        )

    def read(self) -> DataFrame:
        """Read all rows, merged across deltas."""
        return self._merged(self._scan(self._deltas)).drop(_BUCKET, _VERSION)

    def read_for(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows whose lookup keys appear in ``rows``."""
        keys_df = rows.select(*self._layout.lookup_keys).distinct()
        buckets = ", ".join(
            str(bucket)
            for (bucket,) in keys_df.select(self._bucket).distinct().collect()
        )
        candidates_df = self._scan(self._deltas).where(
            f"{_BUCKET} IN ({buckets or 'NULL'})"
        )
        return self._merged(filter_by_keys(candidates_df, keys_df)).drop(
            _BUCKET, _VERSION
        )

    def add(
        self,
        load: int,
        rows: DataFrame,
        notes: dict[str, Any] | None = None,
        digest: str | None = None,
    ) -> None:
        """Write a load as a delta, unless it was already applied. ``rows`` must have at most one row per key."""
        if not self.has_load(load, digest):
            self._commit(rows, self._deltas, 0, **self._with_load(load, notes, digest))
        while self._has_full_tier:
            self._compact(DELTAS_PER_TIER)

    def replace(
        self, load: int, rows: DataFrame, notes: dict[str, Any] | None = None
    ) -> None:
        """Overwrite the table with a load's rows, unless the load was already applied."""
        if not self.has_load(load):
            self._commit(rows, [], 0, **self._with_load(load, notes, None))

    def compact(self) -> None:
        """Merge all deltas into one, so reads no longer need a shuffle or any older version."""
        if self.delta_count > 1:
            self._compact(self.delta_count)

    @property
    def _deltas(self) -> list[dict[str, int]]:
        return self._current.facts["deltas"]

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._current.facts["schema"])

    @property
    def _has_full_tier(self) -> bool:
        """Whether the latest deltas fill a tier.

        The oldest delta usually holds most of the history, so it is only rewritten by an explicit ``compact``.
        """
        return (
            self.delta_count > DELTAS_PER_TIER
            and self._deltas[-DELTAS_PER_TIER]["tier"] == self._deltas[-1]["tier"]
        )

    @property
    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self._layout.lookup_keys), _NUM_BUCKETS).cast("int")

    def _scan(self, deltas: Sequence[dict[str, int]]) -> DataFrame:
        if not deltas:
            raise MissingInputError(
                f"Cannot find a stored table in {self._current.root}."
            )
        paths = [
            replace(self._current, version=delta["version"]).path("rows")
            for delta in deltas
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _merged(self, rows: DataFrame) -> DataFrame:
        keys = self._layout.keys
        aggregates = self._layout.aggregates
        if not keys or self.delta_count == 1:
            return rows
        if aggregates:
            exprs = {
                _BUCKET: f"max({_BUCKET})",
                _VERSION: f"max({_VERSION})",
                **aggregates,
            }
            return rows.groupBy(*keys).agg(
                *[
                    F.expr(exprs[name]).alias(name)
                    for name in get_columns_except(rows, keys)
                ]
            )
        version_rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc(_VERSION))
        )
        return (
            rows.withColumn("_age", version_rank).where(F.col("_age") == 1).drop("_age")
        )

    def _compact(self, count: int) -> None:
        retained_deltas = self._deltas[:-count]
        deltas_to_merge = self._deltas[-count:]
        self._commit(
            self._merged(self._scan(deltas_to_merge)),
            retained_deltas,
            deltas_to_merge[0]["tier"] + 1,
        )

    def _commit(
        self,
        rows: DataFrame,
        retained_deltas: list[dict[str, int]],
        tier: int,
        **metadata: Any,
    ) -> None:
        with publish(
            self._spark, self._current.root, after=self._current.version
        ) as output:
            rows = rows.withColumn(_VERSION, F.lit(output.version))
            if self._layout.lookup_keys:
                rows = (
                    rows.withColumn(_BUCKET, self._bucket)
                    .hint("rebalance", _BUCKET)
                    .sortWithinPartitions(_BUCKET)
                )
            if retained_deltas:
                self._require_stored_types(rows)
            rows.write.parquet(output.path("rows"))
            deltas = [*retained_deltas, {"version": output.version, "tier": tier}]
            output.facts.update(
                self._current.facts,
                schema=rows.schema.jsonValue(),
                deltas=deltas,
                **metadata,
            )
        self._current = output

    def _require_stored_types(self, rows: DataFrame) -> None:
        stored_dtypes = {
            (column.name, column.dataType.simpleString()) for column in self._schema
        }
        if mismatches := sorted(stored_dtypes ^ set(rows.dtypes)):
            raise InputError(
                f"The rows differ from the table in {self._current.root} in these columns: {mismatches}."
            )

    def _with_load(
        self, load: int, notes: dict[str, Any] | None, digest: str | None
    ) -> dict[str, Any]:
        """Return the metadata updates that record a load.

        Load numbers are stored as ``[first, last]`` ranges, so consecutive micro-batches take up a single entry.
        """
        ranges: list[list[int]] = []
        for first, last in sorted([*self._current.facts["loads"], [load, load]]):
            if ranges and first == ranges[-1][1] + 1:
                ranges[-1][1] = last
            else:
                ranges.append([first, last])
        digests = self._current.facts["digests"] | (
            {str(load): digest} if digest else {}
        )
        return {"loads": ranges, "digests": digests, "notes": notes or {}}


def compute_content_digest(rows: DataFrame) -> str:
    """Compute a short digest of the row contents, independent of row order and storage layout."""
    row_hash = F.xxhash64(*[named(name) for name in sorted(rows.columns)])
    count, checksum = rows.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(19, 0)"))
    ).first()
    return f"{count}:{checksum}"
