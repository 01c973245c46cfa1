"""Fitted preprocessing that turns period rows into model inputs: scaling, encoding and null imputation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import QUANTITY, named
from tillcast.errors import require_choice, require_columns
from tillcast.operators.encoding import TRUE_FLAGS, Vocabulary
from tillcast.operators.roles import feature_columns, numeric_features, text_features
from tillcast.operators.scaling import ROBUST, SCALERS, Scaler
from tillcast.runtime import run_concurrently
from tillcast.sources.files import read_json, write_json

LABEL, ONEHOT = ENCODINGS = ("label", "onehot")


def validate_preparation_options(scaler: str, encoding: str) -> None:
    """Raise an error if the scaler or encoding is not supported."""
    require_choice(scaler, SCALERS, "scaler")
    require_choice(encoding, ENCODINGS, "encoding")


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing state: feature order, scaler and vocabulary.

    Use label encoding for tree models and one-hot encoding for linear models.
    """

    features: Sequence[str]
    scaler: Scaler
    vocabulary: Vocabulary
    encoding: str

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        scaler: str = ROBUST,
        encoding: str = LABEL,
        target: str = QUANTITY,
    ) -> Preprocessor:
        """Fit the scaler and vocabulary. Pass only training rows to avoid data leakage."""
        validate_preparation_options(scaler, encoding)
        fitted_scaler, vocabulary = run_concurrently(
            df.sparkSession,
            lambda: Scaler.fit(df, numeric_features(df, target), scaler),
            lambda: Vocabulary.fit(df, text_features(df)),
        )
        return cls(feature_columns(df, target), fitted_scaler, vocabulary, encoding)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the features with encoded and scaled values. Numeric nulls are filled with 0 after scaling."""
        require_columns(df, self.features, "the rows to prepare")
        if self.encoding == LABEL:
            encoded_df = self.vocabulary.encode_labels(df)
        else:
            encoded_df = self.vocabulary.encode_onehot(df).drop(TRUE_FLAGS)
        fill_exprs = {
            name: F.coalesce(named(name), F.lit(0.0)) for name in self.scaler.scales
        }
        return self.scaler.apply(encoded_df).withColumns(fill_exprs)

    def save(self, directory: str) -> Preprocessor:
        """Save the fitted state to a directory and return a preprocessor backed by the saved files."""
        spark = self.vocabulary.levels.sparkSession
        self.scaler.save(spark, directory)
        write_json(
            spark,
            f"{directory}/preparation.json",
            {"features": list(self.features), "encoding": self.encoding},
        )
        return replace(self, vocabulary=self.vocabulary.save(directory))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Preprocessor:
        """Load a preprocessor written by ``save``."""
        state = read_json(
            spark, f"{directory}/preparation.json", "the saved preparation"
        )
        return cls(
            state["features"],
            Scaler.load(spark, directory),
            Vocabulary.load(spark, directory),
            state["encoding"],
        )
