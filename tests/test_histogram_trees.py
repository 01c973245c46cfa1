"""Tests that histogram-based trees match MLlib's exactly, regardless of block size and partitioning."""

import pickle
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillcast import runtime
from tillcast.errors import InputError
from tillcast.models import binned_blocks, boosting, histogram_trees
from tillcast.models.boosting import BoostingSettings, fit_trees
from tillcast.sources.files import to_local_path

FEATURES = [
    "constant",
    "wave",
    "level",
    "mirror",
    "sparse",
    "gappy",
    "flag",
    "ripple",
    "triple",
    "digit",
]


def generate_training_rows(spark, num_rows):
    """Generate synthetic rows with nulls, outliers, a constant-target region and features with tied split gains."""
    return spark.range(num_rows).selectExpr(
        *(
            "id",
            "sin(id) AS wave",
            "id % 11 AS level",
            "if(id % 5 = 0, id % 997, 0) AS sparse",
            "id % 10 AS digit",
        ),
        *(
            "if(id % 7 = 0, NULL, cos(3 * id)) AS gappy",
            "id % 3 = 0 AS flag",
            "1 AS constant",
            "sin(id / 9) AS ripple",
        ),
        *(
            "-level AS mirror",
            "3 * sparse AS triple",
            "wave * level + sparse / 200 + nvl(gappy, 2) AS signal",
        ),
        "if(level < 2, 0, 20 + signal + int(flag) + sin(id * id) + if(id % 401 = 0, 900, 0)) AS quantity",
    )


def assert_same_trees_both_ways(monkeypatch, train_df, settings):
    monkeypatch.setattr(boosting, "FEWEST_ROWS_FOR_HISTOGRAMS", train_df.count() + 1)
    expected = fit_trees(train_df, FEATURES, settings, keys=["id"])
    monkeypatch.setattr(boosting, "FEWEST_ROWS_FOR_HISTOGRAMS", train_df.count())
    monkeypatch.setattr(
        boosting.GBTRegressor,
        "fit",
        lambda *_: pytest.fail("MLlib adds up every row at every level"),
    )
    pd.testing.assert_frame_equal(
        fit_trees(train_df, FEATURES, settings, keys=["id"]), expected, check_exact=True
    )


def test_histogram_trees_match_mllib_on_large_table(spark, monkeypatch):
    assert_same_trees_both_ways(
        monkeypatch, generate_training_rows(spark, 70_000), BoostingSettings(trees=3)
    )


def test_partitioning_and_checkpointing_preserve_trees_and_leave_no_cached_rdds(
    spark, monkeypatch
):
    monkeypatch.setattr(binned_blocks, "_ROWS_PER_BLOCK", 1)
    monkeypatch.setattr(binned_blocks, "_MOST_COLLECTED_PARTITIONS", 2)
    monkeypatch.setattr(histogram_trees, "_TREES_PER_CHECKPOINT", 4)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert_same_trees_both_ways(
        monkeypatch,
        generate_training_rows(spark, 45_000),
        BoostingSettings(trees=9, depth=2, bins=32),
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_histogram_pass_serializes_only_scores_and_bin_files_are_cleaned_up(
    spark, monkeypatch
):
    captured_blocks = []

    def spy_add_up(blocks, *args):
        captured_blocks.append(blocks.values().collect())
        return binned_blocks.add_up(blocks, *args)

    monkeypatch.setattr(histogram_trees, "add_up", spy_add_up)
    assert_same_trees_both_ways(
        monkeypatch,
        generate_training_rows(spark, 20_000),
        BoostingSettings(trees=2, depth=2),
    )
    assert max(len(pickle.dumps(blocks)) for blocks in captured_blocks) < 9 * 20_000
    assert not any(block.fixed.parent.exists() for block in captured_blocks[0])


def test_scratch_folder_inherits_shared_folder_permissions(
    spark, monkeypatch, tmp_path
):
    tmp_path.chmod(0o770)
    monkeypatch.setattr(runtime, "new_folder", lambda _: f"{tmp_path}/new")
    with runtime.mounted_scratch(spark) as folder:
        assert folder.stat().st_mode == tmp_path.stat().st_mode


def test_trees_match_mllib_with_non_local_shared_folder(spark, monkeypatch, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.bins.link./shared", tmp_path.as_uri()
    )
    assert to_local_path(spark, f"file:{tmp_path}/a b") == Path(tmp_path, "a b")
    assert to_local_path(spark, "viewfs://bins/shared/new") is None
    monkeypatch.setattr(runtime, "new_folder", lambda _: "viewfs://bins/shared/new")
    assert_same_trees_both_ways(
        monkeypatch,
        generate_training_rows(spark, 3000),
        BoostingSettings(trees=2, depth=3),
    )


def test_trees_match_mllib_when_node_ids_exceed_one_byte(spark, monkeypatch):
    assert_same_trees_both_ways(
        monkeypatch,
        generate_training_rows(spark, 9000),
        BoostingSettings(trees=2, depth=10, bins=16),
    )


@pytest.mark.parametrize("target", ["quantity", "id % 2", "7"])
def test_tie_breaking_in_small_nodes_matches_mllib(spark, monkeypatch, target):
    train_df = generate_training_rows(spark, 300).withColumns(
        {"quantity": F.expr(target), "digit": F.expr("id % 9")}
    )
    assert_same_trees_both_ways(
        monkeypatch, train_df, BoostingSettings(trees=3, bins=300)
    )


@pytest.mark.parametrize("column", ["wave", "quantity"])
def test_infinite_values_are_rejected(spark, monkeypatch, column):
    monkeypatch.setattr(boosting, "FEWEST_ROWS_FOR_HISTOGRAMS", 1)
    train_df = generate_training_rows(spark, 100).withColumn(
        column, F.expr(f"if(id = 7, double('inf'), {column})")
    )
    with pytest.raises(InputError, match="infinite"):
        fit_trees(train_df, FEATURES, BoostingSettings(), keys=["id"])


@pytest.mark.parametrize(
    "setting",
    [{"bins": 1}, {"row_share": 0}, {"column_share": 1.5}, {"learning_rate": -1}],
)
def test_invalid_settings_are_rejected_before_training(setting):
    with pytest.raises(InputError):
        BoostingSettings(**setting)
