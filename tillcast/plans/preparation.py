"""Preprocessing jobs that convert a period table into numeric model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import PERIOD_KEY, QUANTITY, SPLIT, TRAIN, named
from tillcast.errors import require_choice
from tillcast.operators import roles
from tillcast.operators.audit import DATASET, ROW_NO, audited_features
from tillcast.operators.coercion import NumericCoercer
from tillcast.operators.encoding import FLAG_POSITIONS, Vocabulary
from tillcast.operators.preparation import LABEL, ONEHOT, Preprocessor
from tillcast.operators.scaling import MINMAX, ROBUST, SCALERS, STANDARD, Scaler
from tillcast.operators.splits import filter_by_side, split_by_years
from tillcast.runtime import run_concurrently
from tillcast.settings import TEST_YEARS, Years
from tillcast.sources.outputs import publish
from tillcast.sources.tables import read_periods, read_splits


def classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the period table's columns as numerical, categorical or date, and count their nulls."""
    return roles.describe_columns(read_periods(spark, data_dir))


def scale_minmax(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale each numeric feature to [0, 1] and save its minimum and range."""
    return _scale(spark, data_dir, output_dir, MINMAX)


def scale_standard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale each numeric feature to zero mean and unit variance; save its mean and population standard deviation."""
    return _scale(spark, data_dir, output_dir, STANDARD)


def scale_robust(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale each numeric feature using its exact median and interquartile range, which are robust to outliers."""
    return _scale(spark, data_dir, output_dir, ROBUST)


def encode_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode string features in sorted order for tree models, and save the vocabulary."""
    periods = read_periods(spark, data_dir)
    text_cols = roles.text_features(periods)
    with publish(spark, output_dir) as output:
        vocabulary = Vocabulary.fit(periods, text_cols).save(output.folder)
    return vocabulary.encode_labels(
        _select_with_keys(periods, *text_cols, *roles.boolean_features(periods))
    )


def encode_onehot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_columns: bool = False,
) -> DataFrame:
    """One-hot encode string features, dropping the first category of each, and save the ordered list of flags.

    Each row lists the names of its active flags; ``flag_count`` is the total number of flags. For a small vocabulary,
    set ``as_columns`` to get one boolean column per flag instead.
    """
    periods = read_periods(spark, data_dir)
    text_cols = roles.text_features(periods)
    with publish(spark, output_dir) as output:
        fitted = Vocabulary.fit(periods, text_cols)
        vocabulary, _ = run_concurrently(
            spark,
            lambda: fitted.save(output.folder),
            lambda: output.write_table("flags", fitted.flags()),
        )
    df = _select_with_keys(periods, *text_cols, *roles.boolean_features(periods))
    if as_columns:
        return vocabulary.encode_flag_columns(df)
    encoded_df = vocabulary.encode_onehot(df)
    return encoded_df.drop(FLAG_POSITIONS).withColumn(
        "flag_count", F.lit(vocabulary.flag_count).cast("long")
    )


def training_table_linear(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scaler: str = ROBUST,
) -> DataFrame:
    """Build the feature matrix for linear models: scaled, imputed numeric features and one-hot indices.

    Saves the fitted preprocessor and reports which columns had nulls imputed.
    """
    require_choice(scaler, SCALERS, "scaler")
    periods = read_periods(spark, data_dir)
    null_counts_df = (
        roles.describe_columns(periods)
        .where("null_rows > 0")
        .select("column_name", "null_rows")
    )
    with publish(spark, output_dir) as output:
        preprocessor, null_counts = run_concurrently(
            spark,
            lambda: Preprocessor.fit(periods, scaler, ONEHOT).save(output.folder),
            null_counts_df.collect,
        )
        output.report(filled_nulls=dict(null_counts))
    dense_cols = (*roles.numeric_features(periods), *roles.boolean_features(periods))
    return _select_with_keys(
        preprocessor.apply(periods), QUANTITY, *dense_cols, FLAG_POSITIONS
    )


def training_table_fit_on_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_years: Years = TEST_YEARS,
    scaler: str = ROBUST,
) -> DataFrame:
    """Fit scaling and label encoding on the training split only, to avoid data leakage, and apply them to all rows.

    The preprocessor is saved and reloaded before it is applied, matching how a later scoring job would use it.
    """
    df = split_by_years(read_periods(spark, data_dir), test_years)
    with publish(spark, output_dir) as output:
        Preprocessor.fit(filter_by_side(df, TRAIN), scaler, LABEL).save(output.folder)
    preprocessor = Preprocessor.load(spark, output.folder)
    return _select_with_keys(
        preprocessor.apply(df), SPLIT, QUANTITY, *preprocessor.features
    )


def coerce_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Coerce each input dataset's features to numeric types, using consistent category codes across its splits.

    String columns that are numeric throughout a dataset are cast. Writes the list of columns encoded as categories.
    """
    df = read_splits(spark, data_dir)
    features = audited_features(df)
    coercer = NumericCoercer.fit(df, features, DATASET)
    with publish(spark, output_dir) as output:
        output.write_csv("category_columns", coercer.categories())
    return coercer.apply(
        df.select(ROW_NO, DATASET, SPLIT, *[named(name) for name in features])
    )


def _scale(
    spark: SparkSession, data_dir: str, output_dir: str | None, scaler_type: str
) -> DataFrame:
    periods = read_periods(spark, data_dir)
    numeric_cols = roles.numeric_features(periods)
    scaler = Scaler.fit(periods, numeric_cols, scaler_type)
    with publish(spark, output_dir) as output:
        scaler.save(spark, output.folder)
    return scaler.apply(_select_with_keys(periods, QUANTITY, *numeric_cols))


def _select_with_keys(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*PERIOD_KEY, *[named(name) for name in columns])
