"""Ridge regression on scaled numeric features and sparse one-hot features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillcast.columns import PERIOD_KEY, PREDICTED, QUANTITY, named
from tillcast.errors import require_count
from tillcast.operators.encoding import FLAG_POSITIONS
from tillcast.operators.preparation import Preprocessor
from tillcast.runtime import new_folder

_SPARSE_VECTOR_TYPE = 0


@dataclass(frozen=True)
class LinearSettings:
    """Ridge regression settings. L-BFGS uses memory linear in the feature count, so it scales to any catalogue.

    Rolling sums and means are nearly collinear; the L2 ``penalty`` keeps their coefficients finite. The solver stops
    when the relative change in the objective falls below ``tolerance``, or after ``iterations`` passes over the data.
    """

    penalty: float = 0.1
    iterations: int = 1000
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        require_count(self.iterations, "number of iterations")


def build_feature_matrix(
    periods_df: DataFrame, preprocessor: Preprocessor
) -> DataFrame:
    """Return each row's keys, target and a sparse ``features`` vector of preprocessed numeric, then one-hot, features.

    MLlib's encoders store metadata for every category in the schema, which does not scale to a large catalogue.
    Instead, the vector's fields are written to shared storage and read back as a vector. This also avoids recomputing
    the preprocessing on each solver pass.
    """
    spark = periods_df.sparkSession
    dense_cols = _dense_features(preprocessor)
    dense_values = F.array(
        [F.coalesce(named(name).cast("double"), F.lit(0.0)) for name in dense_cols]
    )
    one_hot_indices = F.transform(
        FLAG_POSITIONS, lambda position: position.cast("int") + len(dense_cols)
    )
    vector = F.struct(
        F.lit(_SPARSE_VECTOR_TYPE).cast("byte").alias("type"),
        F.lit(len(dense_cols) + preprocessor.vocabulary.flag_count).alias("size"),
        F.concat(F.lit(list(range(len(dense_cols)))), one_hot_indices).alias("indices"),
        F.concat(
            dense_values, F.array_repeat(F.lit(1.0), F.size(FLAG_POSITIONS))
        ).alias("values"),
    )
    staging_dir = new_folder(spark)
    preprocessor.apply(periods_df).select(
        *PERIOD_KEY, QUANTITY, vector.alias("features")
    ).write.parquet(staging_dir)
    schema = StructType(
        [
            *periods_df.select(*PERIOD_KEY, QUANTITY).schema,
            StructField("features", VectorUDT()),
        ]
    )
    return spark.read.schema(schema).parquet(staging_dir)


def fit_linear(
    train_df: DataFrame, settings: LinearSettings = LinearSettings()
) -> LinearRegressionModel:
    """Fit a ridge regression with an intercept, dropping rows with a missing target."""
    estimator = LinearRegression(
        labelCol=QUANTITY,
        predictionCol=PREDICTED,
        regParam=settings.penalty,
        solver="l-bfgs",
        maxIter=settings.iterations,
        tol=settings.tolerance,
    )
    return estimator.fit(train_df.dropna(subset=QUANTITY))


def get_convergence_info(model: LinearRegressionModel) -> dict[str, int | bool]:
    """Return the iteration count and whether the solver converged before the iteration limit."""
    iterations = model.summary.totalIterations
    return {"iterations": iterations, "converged": iterations < model.getMaxIter()}


def get_coefficients(
    model: LinearRegressionModel, preprocessor: Preprocessor
) -> DataFrame:
    """Return the intercept and the weight of each numeric and one-hot feature, keyed by ``feature`` name."""
    one_hot_df = preprocessor.vocabulary.flags()
    dense_names = ["(intercept)", *_dense_features(preprocessor)]
    dense_coefs, one_hot_coefs = np.split(
        np.append(model.intercept, model.coefficients.toArray()), [len(dense_names)]
    )
    spark = one_hot_df.sparkSession
    dense_coefs_df = spark.createDataFrame(
        pa.table({"feature": dense_names, "weight": dense_coefs})
    )
    one_hot_coefs_df = spark.createDataFrame(
        pa.table({"position": np.arange(len(one_hot_coefs)), "weight": one_hot_coefs})
    )
    return dense_coefs_df.union(
        one_hot_df.join(one_hot_coefs_df, "position").select("flag", "weight")
    )


def _dense_features(preprocessor: Preprocessor) -> list[str]:
    return [
        name
        for name in preprocessor.features
        if name not in preprocessor.vocabulary.counts
    ]
