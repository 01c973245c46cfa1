"""Tests for published outputs, stored tables, CSV round trips and incremental loads."""

import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.support import (
    assert_same_rows,
    copy_tables,
    get_physical_plan,
    read_arrow,
    count_parquet_rows,
    run_sql,
    stop_before_finishing,
    write_arrow,
    write_with_reference_schema,
)
from tillcast.errors import InputError, MissingInputError
from tillcast.plans.incremental import (
    PeriodStore,
    compact_tables,
    refresh_period_table,
    upsert_daily_totals,
)
from tillcast.plans.splits import store_and_reload_splits
from tillcast.runtime import (
    new_folder,
    session_setting,
    get_staging_dir,
    create_local_dataframe,
)
from tillcast.sources import stored_table
from tillcast.sources.files import write_json
from tillcast.sources.outputs import find_latest, latest, publish
from tillcast.sources.split_files import read_split_files
from tillcast.sources.stored_table import TableLayout, StoredTable
from tillcast.sources.tables import read_holidays, read_lines


def test_readers_see_latest_committed_version(spark, tmp_path):
    assert find_latest(spark, str(tmp_path)) is None
    for run in ("first", "second"):
        with publish(spark, str(tmp_path)) as output:
            output.report(run=run)
    with pytest.raises(ZeroDivisionError), publish(spark, str(tmp_path)) as output:
        output.write_table("half", spark.range(3))
        raise ZeroDivisionError
    assert latest(spark, str(tmp_path)).facts == {"run": "second"}


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    write_json(spark, f"{tmp_path}/facts.json", 1)
    with pytest.raises(FileExistsError):
        write_json(spark, f"{tmp_path}/facts.json", 2)


def test_staging_requires_shared_checkpoint_dir(spark):
    assert new_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_staging_dir(cluster_session)


def test_loads_are_idempotent_and_write_only_incoming_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), TableLayout(["key"], lookup_keys=["key"]))
    loads = {
        0: [],
        1: [(1, "a"), (11, "a"), (2, "a")],
        5: [(1, "b"), (3, "b")],
        6: [],
        3: [(4, "c")],
    }
    for load_id, rows in loads.items():
        table.add(load_id, create_local_dataframe(spark, rows, "key int, value string"))
    table.add(1, create_local_dataframe(spark, [(1, "again")], "key int, value string"))
    assert dict(StoredTable(spark, str(tmp_path)).read().collect()) == {
        1: "b",
        11: "a",
        2: "a",
        3: "b",
        4: "c",
    }
    assert table.read_for(
        create_local_dataframe(spark, [(1,), (99,)], "key int")
    ).collect() == [(1, "b")]
    assert count_parquet_rows(tmp_path) == 6
    assert latest(spark, str(tmp_path)).facts["loads"] == [[0, 1], [3, 3], [5, 6]]
    with pytest.raises(InputError, match="differ"):
        table.add(
            7, create_local_dataframe(spark, [(1, "d")], "key long, value string")
        )


def test_deltas_are_compacted_in_tiers_and_on_demand(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "DELTAS_PER_TIER", 3)
    table = StoredTable(
        spark, f"{tmp_path}/sums", TableLayout(["key"], {"total": "sum(total)"})
    )
    delta_counts = []
    for load_id in range(11):
        table.add(
            load_id,
            create_local_dataframe(
                spark, [(load_id % 2, load_id)], "key int, total long"
            ),
        )
        delta_counts.append(table.delta_count)
    assert delta_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert compact_tables(spark, str(tmp_path)).collect() == [(f"{tmp_path}/sums", 3)]
    compacted = StoredTable(spark, f"{tmp_path}/sums")
    assert (
        dict(compacted.read().collect())
        == dict(table.read().collect())
        == {0: 30, 1: 25}
    )
    assert compacted.has_load(10) and "Exchange" not in get_physical_plan(
        compacted.read()
    )


def test_key_lookup_skips_non_matching_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), TableLayout(lookup_keys=["key"]))
    with session_setting(spark, "spark.sql.files.maxRecordsPerFile", "1000"):
        table.add(0, spark.range(40_000).selectExpr("id % 400 AS key", "id"))
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        matched_df = table.read_for(
            create_local_dataframe(spark, [(5,), (250,)], "key long")
        )
        assert len(matched_df.collect()) == 200
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 200 <= scan.metrics().apply("numOutputRows").value() <= 4000


def test_incremental_write_volume_is_independent_of_table_size(
    spark, tiny_data, tmp_path
):
    def generate_lines(num_series, start_offset, num_days):
        return spark.range(num_series * num_days).selectExpr(
            f"id + {start_offset} * 1000 AS line_no",
            f"string(date_add(DATE '2025-06-02', int({start_offset} + id div {num_series}))) AS sale_date",
            f"id % {num_series} % 3 AS site_no",
            f"id % {num_series} AS item_no",
            "concat('Item ', item_no) AS item_name",
            "1D AS quantity",
        )

    rows_written = []
    holidays_df = read_holidays(spark, tiny_data)
    for scale in (1, 10):
        store = PeriodStore(spark, f"{tmp_path}/{scale}")
        store.refresh(
            1, generate_lines(6 * scale, -42 * scale, 42 * scale), holidays_df
        )
        initial_count = count_parquet_rows(tmp_path / str(scale))
        store.refresh(2, generate_lines(2, 0, 3), holidays_df)
        rows_written.append(count_parquet_rows(tmp_path / str(scale)) - initial_count)
    assert rows_written == [6 + 2 + 2] * 2


@pytest.mark.parametrize("job", [upsert_daily_totals, refresh_period_table])
def test_rejects_new_lines_with_existing_load_id(spark, tiny_data, tmp_path, job):
    lines = read_arrow(tiny_data, "till_lines")
    copy_tables(tiny_data, tmp_path, "holiday_dates")
    write_arrow(tmp_path, "till_lines", lines[:50], "first")
    job(spark, str(tmp_path), f"{tmp_path}/out", load=1)
    write_arrow(tmp_path, "till_lines", lines[50:], "second")
    with pytest.raises(InputError, match="new load number"):
        job(spark, str(tmp_path), f"{tmp_path}/out")


def test_concurrent_write_conflict_fails_without_data_loss(spark, tmp_path):
    stale_writer = StoredTable(spark, str(tmp_path))
    first_writer = StoredTable(spark, str(tmp_path))
    first_writer.add(1, spark.range(3))
    with pytest.raises(FileExistsError):
        stale_writer.add(2, spark.range(5))
    assert StoredTable(spark, str(tmp_path)).read().count() == 3


def test_explicit_load_id_ingests_directory_as_single_load(spark, tiny_data, tmp_path):
    for load_id in (1, 2, 2):
        totals_df = upsert_daily_totals(spark, tiny_data, str(tmp_path), load=load_id)
    line_count = pc.sum(run_sql("upsert_daily_totals", tiny_data)["line_count"]).as_py()
    assert totals_df.groupBy("merge_action").sum("line_count").collect() == [
        ("updated", 2 * line_count)
    ]


def test_csv_round_trip_preserves_edge_case_values(spark, tiny_data, tmp_path):
    # Synthetic names covering values that CSV readers often parse incorrectly.
    names = [
        'a,"b"',
        '"',
        '""',
        "\\",
        'a\\"',
        "\\N",
        " a ",
        " ",
        "\t",
        "\n",
        "a\r\nb",
        "a\rb",
        "\r",
        "\n\na\n",
    ]
    names += [
        "#a",
        "null",
        "NaN",
        "\ufeffa",
        "a\x00b",
        "\x00",
        "\u2028\x85",
        "é\U0001f6d2",
        "x" * 100_000,
        "",
        None,
    ]
    rows = read_arrow(tiny_data, "period_rows").to_pylist()[: len(names)]
    prices = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e-7, None] * 5
    rows = [
        row | {"site_name": name, "holiday_name": name, "price_list": price}
        for row, name, price in zip(rows, names, prices, strict=True)
    ]
    write_with_reference_schema(tmp_path, "period_rows", rows, tiny_data)
    reloaded_df = store_and_reload_splits(spark, str(tmp_path))
    assert {row.site_name for row in reloaded_df.collect()} == set(names) - {""}
    assert {row.price_list for row in reloaded_df.collect()} == set(prices)
    assert_same_rows(reloaded_df, run_sql("store_and_reload_splits", tmp_path))


def test_both_splits_are_required_but_metadata_is_optional(spark, tiny_data, tmp_path):
    test_row_count = (
        store_and_reload_splits(spark, tiny_data, str(tmp_path))
        .where("side = 'test'")
        .count()
    )
    output_dir = Path(latest(spark, str(tmp_path)).folder)
    assert (
        read_split_files(spark, str(tmp_path)).test_metadata.count() == test_row_count
    )
    (output_dir / "test_metadata").rename(output_dir / "mislaid_metadata")
    assert read_split_files(spark, str(tmp_path)).test_metadata is None
    (output_dir / "train").rename(output_dir / "mislaid_train")
    with pytest.raises(MissingInputError, match="train folder"):
        read_split_files(spark, str(tmp_path))


def test_upsert_recovers_from_interruption_and_is_idempotent(
    spark, tiny_data, tmp_path
):
    with stop_before_finishing("v000002"):
        upsert_daily_totals(spark, tiny_data, str(tmp_path))
    expected = run_sql("upsert_daily_totals", tiny_data)
    first_load = expected.filter(pc.field("merge_action") != "inserted")
    assert StoredTable(spark, str(tmp_path)).read().count() == first_load.num_rows
    for _ in range(2):
        assert_same_rows(upsert_daily_totals(spark, tiny_data, str(tmp_path)), expected)


def rebuild_with_new_flags(data_dir, temp_dir):
    lines = read_arrow(data_dir, "till_lines")
    write_arrow(
        temp_dir,
        "till_lines",
        lines.filter(pc.field("loaded_at") < pa.scalar(dt.datetime(2025, 12, 1))),
    )
    copy_tables(data_dir, temp_dir, "holiday_dates")
    initial, final = (
        run_sql("build_period_table", input_dir) for input_dir in (temp_dir, data_dir)
    )
    initial_keys, final_keys = (
        list(zip(*table.select([0, 1, 2]).to_pydict().values()))
        for table in (initial, final)
    )
    existing_keys = set(initial_keys)
    return final.append_column(
        "is_new", pa.array([key not in existing_keys for key in final_keys], pa.bool_())
    )


def test_interrupted_refresh_resumes_and_matches_full_rebuild(
    spark, tiny_data, tmp_path
):
    expected = rebuild_with_new_flags(tiny_data, tmp_path / "first")
    with stop_before_finishing("periods/v000002"):
        refresh_period_table(spark, tiny_data, f"{tmp_path}/out")
    assert PeriodStore(spark, f"{tmp_path}/out").periods.read().count() == expected[
        "is_new"
    ].to_pylist().count(False)
    for _ in range(2):
        assert_same_rows(
            refresh_period_table(spark, tiny_data, f"{tmp_path}/out"), expected
        )


@pytest.mark.parametrize(
    "late_lines",
    [
        pytest.param([(2, "2024-02-27", "Tap")], id="an earlier day moves all periods"),
        pytest.param([(2, "2025-02-01", "Tap")], id="a new year brings holidays"),
        pytest.param([(3, None, "Faucet")] * 4, id="unusable lines rename an item"),
        pytest.param([], id="nothing arrives"),
    ],
)
def test_refresh_updates_series_without_new_lines(
    spark, tiny_data, tmp_path, late_lines
):
    initial_lines = [
        (1, "2024-03-01", "Tap"),
        (1, "2024-12-30", "Tap"),
        (2, "2024-04-01", "Tap"),
    ]
    loads = [(line, dt.datetime(2025, 1, 1)) for line in initial_lines]
    loads += [(line, dt.datetime(2025, 12, 1)) for line in late_lines]
    lines = [
        {
            "line_no": line_no,
            "loaded_at": loaded_at,
            "site_no": site,
            "item_no": 7,
            "sale_date": date,
            "item_name": name,
        }
        for line_no, ((site, date, name), loaded_at) in enumerate(loads)
    ]
    write_with_reference_schema(
        tmp_path, "till_lines", [line | {"quantity": 2.0} for line in lines], tiny_data
    )
    copy_tables(tiny_data, tmp_path, "holiday_dates")
    assert_same_rows(
        refresh_period_table(spark, str(tmp_path)),
        rebuild_with_new_flags(tmp_path, tmp_path / "first"),
    )


def test_refresh_rejects_schema_mismatch(spark, tiny_data, tmp_path):
    store = PeriodStore(spark, str(tmp_path))
    lines_df = read_lines(spark, tiny_data)
    holidays_df = read_holidays(spark, tiny_data)
    store.refresh(1, lines_df.limit(0), holidays_df)
    with pytest.raises(InputError, match="attributes"):
        store.refresh(2, lines_df.drop("price_list"), holidays_df)
