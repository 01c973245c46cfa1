"""Audit, training and scoring jobs for user-supplied train and test sets, with one model per ``dataset``.

Input is the ``split_rows`` table in ``data_dir``, or CSV files in ``sets_dir``. Each stage can run independently.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import ACTUAL, PREDICTED, QUANTITY, TEST, TRAIN, named
from tillcast.errors import InputError, require_columns
from tillcast.models.backtest import write_metrics
from tillcast.models.boosting import BoostingSettings, fit_trees
from tillcast.models.demand import DemandModel
from tillcast.operators.audit import DATASET, ROW_NO, audited_features
from tillcast.operators.coercion import NumericCoercer
from tillcast.operators.lookup import Lookup, join_lookups
from tillcast.operators.splits import filter_by_side
from tillcast.plans.audits import audit_split_report
from tillcast.plans.training import TOP_FEATURES
from tillcast.runtime import run_concurrently, new_folder, materialize
from tillcast.sources.outputs import latest, publish
from tillcast.sources.split_files import read_sets

# Capped because each dataset adds a training run and a branch to the scoring query plan.
MAX_DATASETS = 1000


def train_handed_in_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sets_dir: str | None = None,
    csv_schema: str | None = None,
    boosting: BoostingSettings = BoostingSettings(base_partitions=1),
) -> DataFrame:
    """Audit each dataset, train a model on it as supplied, and score its test rows with the saved model.

    Returns every test row with its dataset's audit verdict. A failed audit does not block training or scoring.
    """
    root = output_dir or new_folder(spark)
    source_options = {"sets_dir": sets_dir, "csv_schema": csv_schema}
    audit_summary, _ = run_concurrently(
        spark,
        lambda: audit_split_report(spark, data_dir, f"{root}/audit", **source_options),
        lambda: fit_handed_in_sets(
            spark, data_dir, f"{root}/models", boosting=boosting, **source_options
        ),
    )
    scores = score_handed_in_sets(
        spark, data_dir, f"{root}/scores", model_dir=f"{root}/models", **source_options
    )
    with_verdict = join_lookups(
        scores, Lookup.measure(audit_summary.select(DATASET, "verdict"), [DATASET])
    )
    return with_verdict.select(
        ROW_NO, DATASET, "verdict", *map(named, scores.columns[2:])
    )


def fit_handed_in_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sets_dir: str | None = None,
    csv_schema: str | None = None,
    boosting: BoostingSettings = BoostingSettings(base_partitions=1),
) -> DataFrame:
    """Train and save a model per dataset on its unscaled training rows, and return the label-encoded columns.

    String-to-numeric conversions are fitted on training rows with a non-null quantity and saved with the models.
    """
    splits = read_sets(spark, data_dir, sets_dir, csv_schema)
    features = audited_features(splits)
    train_df = filter_by_side(splits, TRAIN).dropna(subset=QUANTITY)
    dataset_counts = (
        train_df.groupBy(DATASET).count().orderBy(DATASET).take(MAX_DATASETS + 1)
    )
    if len(dataset_counts) > MAX_DATASETS:
        raise InputError(
            f"There are over {MAX_DATASETS} datasets; train them in several runs."
        )
    coercer = NumericCoercer.fit(train_df, features, DATASET)
    numeric_df = materialize(coercer.apply(train_df).sortWithinPartitions(DATASET))

    with publish(spark, output_dir) as output:

        def fit_and_save(folder: str, dataset: str, train_count: int) -> dict:
            nodes = fit_trees(
                numeric_df.where(F.col(DATASET).eqNullSafe(dataset)),
                features,
                boosting,
                keys=[ROW_NO],
            )
            model = DemandModel(nodes, features, boosting)
            model.save(spark, output.path(folder))
            top_features = dict(model.importance()[:TOP_FEATURES])
            return {
                "dataset": dataset,
                "folder": folder,
                "train_rows": train_count,
                "top_features": top_features,
            }

        fit_tasks = [
            partial(fit_and_save, f"model_{index}", *row)
            for index, row in enumerate(dataset_counts)
        ]
        output.report(models=run_concurrently(spark, *fit_tasks))
        coercer.save(output.folder)
    return coercer.categories()


def score_handed_in_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str,
    sets_dir: str | None = None,
    csv_schema: str | None = None,
) -> DataFrame:
    """Score each test row with its dataset's saved model (null if there is none), and write metrics per dataset."""
    artifacts = latest(spark, model_dir, "the saved models")
    coercer = NumericCoercer.load(spark, artifacts.folder)
    test_df = filter_by_side(read_sets(spark, data_dir, sets_dir, csv_schema), TEST)
    require_columns(test_df, coercer.features, "the test rows")
    numeric_df = materialize(coercer.apply(test_df).sortWithinPartitions(DATASET))

    def score_rows(
        df: DataFrame, train_count: int, model: DemandModel | None
    ) -> DataFrame:
        score = model.scorer().column() if model else F.lit(None).cast("double")
        train_count_col = F.lit(train_count).cast("long").alias("train_rows")
        actual = F.col(QUANTITY).alias(ACTUAL)
        return df.select(
            ROW_NO,
            DATASET,
            train_count_col,
            *map(named, coercer.text),
            actual,
            score.alias(PREDICTED),
        )

    scored_dfs, unmatched_df = [], numeric_df
    for entry in artifacts.facts["models"]:
        in_dataset = F.col(DATASET).eqNullSafe(entry["dataset"])
        model = DemandModel.load(spark, artifacts.path(entry["folder"]))
        scored_dfs.append(
            score_rows(numeric_df.where(in_dataset), entry["train_rows"], model)
        )
        unmatched_df = unmatched_df.where(~in_dataset)
    with publish(spark, output_dir) as output:
        scores = output.write_table(
            "predictions",
            reduce(DataFrame.union, scored_dfs, score_rows(unmatched_df, 0, None)),
        )
        if scores.isEmpty():
            output.report(evaluation="skipped, as there are no test rows")
        else:
            write_metrics(output, scores, DATASET)
    return scores
