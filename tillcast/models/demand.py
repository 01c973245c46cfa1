"""Demand model that bundles gradient-boosted trees with the preprocessing needed to score raw period rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import PREDICTED, QUANTITY
from tillcast.errors import InputError, require_columns
from tillcast.functions.dates import CALENDAR_FEATURES
from tillcast.models.boosting import BoostingSettings, fit_trees
from tillcast.models.scoring import Features, Scorer
from tillcast.models.trees import (
    read_nodes,
    get_split_features,
    build_tree_scorer,
    write_nodes,
)
from tillcast.operators.encoding import code_column
from tillcast.operators.features import add_period_history
from tillcast.operators.preparation import LABEL, Preprocessor
from tillcast.settings import HistorySpec
from tillcast.sources.files import exists, read_json, write_json
from tillcast.sources.outputs import latest


@dataclass(frozen=True)
class DemandModel:
    """A tree ensemble and its ordered feature list. Externally trained models have only these and skip scaling.

    If ``preparation`` is set, features are scaled and label-encoded. If ``history`` is set, lag and rolling features
    are computed from earlier period totals and replace those in the input table.
    """

    nodes: pd.DataFrame
    features: Sequence[str]
    settings: BoostingSettings | None = None
    preparation: Preprocessor | None = None
    history: HistorySpec | None = None
    target: str = QUANTITY

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        preprocessor: Preprocessor,
        settings: BoostingSettings,
        target: str = QUANTITY,
    ) -> DemandModel:
        """Fit on training data already transformed by ``preprocessor``."""
        if preprocessor.encoding != LABEL:
            raise InputError("Trees are fitted on label-encoded features.")
        nodes = fit_trees(train_df, preprocessor.features, settings, target)
        return cls(nodes, preprocessor.features, settings, preprocessor, target=target)

    @classmethod
    def fit_on_history(
        cls, train_df: DataFrame, history: HistorySpec, settings: BoostingSettings
    ) -> DemandModel:
        """Fit on the history and calendar features of training data produced by ``add_period_history``."""
        features = [*history.columns, *CALENDAR_FEATURES]
        require_columns(train_df, features, "the training rows")
        return cls(
            fit_trees(train_df, features, settings), features, settings, history=history
        )

    def first_trees(self, num_trees: int) -> DemandModel:
        """Return a copy of the model truncated to its first ``num_trees`` trees."""
        nodes = self.nodes[self.nodes.tree_id.rank(method="dense") <= num_trees]
        return replace(
            self,
            nodes=nodes,
            settings=self.settings and replace(self.settings, trees=num_trees),
        )

    def with_inputs(self, periods_df: DataFrame) -> DataFrame:
        """Add the scorer inputs that require a window or a join: history features and label codes."""
        return self.with_codes(
            add_period_history(periods_df, self.history) if self.history else periods_df
        )

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add only the label codes, for use when recursive forecasting supplies the history features."""
        require_columns(df, self.features, "the rows to score")
        return self.preparation.vocabulary.with_codes(df) if self.preparation else df

    def scorer(self) -> Scorer:
        """Build a scorer for ``with_inputs`` rows. It applies scaling, so recursive features are scaled too."""
        tree_scorer = build_tree_scorer(self.nodes)
        if self.preparation is None:
            return tree_scorer
        scales = self.preparation.scaler.scales
        categoricals = self.preparation.vocabulary.counts
        input_cols = {
            name: code_column(name) if name in categoricals else name
            for name in tree_scorer.inputs
        }

        def predict(features: Features) -> np.ndarray:
            scaled_features = {}
            for name, input_col in input_cols.items():
                center, scale = scales.get(name) or (0.0, 1.0)
                scaled_features[name] = np.nan_to_num(
                    (features[input_col] - center) / scale
                )
            return tree_scorer.predict(scaled_features)

        return Scorer(list(input_cols.values()), predict)

    def predict(
        self,
        periods_df: DataFrame,
        condition: Column | None = None,
        output_col: str = PREDICTED,
    ) -> DataFrame:
        """Score rows matching ``condition`` one step ahead, using observed features. Scores are not clipped at 0."""
        inputs_df = self.with_inputs(periods_df).where(
            F.lit(True) if condition is None else condition
        )
        return inputs_df.withColumn(output_col, self.scorer().column()).drop(
            *map(code_column, self.features)
        )

    def importance(self) -> list[tuple[str, float]]:
        """Return each feature's fraction of the total split gain, in descending order with ties broken by name."""
        if "gain" not in self.nodes:
            raise InputError("This model does not record the gain of its splits.")
        gains = self.nodes.groupby("feature").gain.sum()
        total_gain = self.nodes.gain.sum() or 1.0
        importances = [
            (name, float(gains.get(name, 0.0) / total_gain)) for name in self.features
        ]
        return sorted(importances, key=lambda item: (-item[1], item[0]))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the trees, target, feature order, settings and optional preprocessor to ``model_dir``."""
        write_nodes(spark, self.nodes, model_dir)
        if self.preparation:
            self.preparation.save(model_dir)
        metadata = {
            "target": self.target,
            "features": list(self.features),
            "settings": self.settings and asdict(self.settings),
            "prepared": self.preparation is not None,
            "history": self.history and asdict(self.history),
        }
        write_json(spark, f"{model_dir}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> DemandModel:
        """Load a model from a directory written by ``save``, or from one containing only a node table."""
        nodes = read_nodes(spark, model_dir)
        if not exists(spark, f"{model_dir}/model.json"):
            return cls(nodes, get_split_features(nodes))
        metadata = read_json(spark, f"{model_dir}/model.json", "the saved model")
        return cls(
            nodes,
            metadata["features"],
            metadata["settings"] and BoostingSettings(**metadata["settings"]),
            Preprocessor.load(spark, model_dir) if metadata["prepared"] else None,
            metadata["history"] and HistorySpec(**metadata["history"]),
            metadata.get("target", QUANTITY),
        )


def load_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DemandModel:
    """Load the latest model published to ``model_dir`` if given, otherwise the ``tree_nodes`` table in ``data_dir``."""
    model = DemandModel.load(
        spark,
        latest(spark, model_dir, "a saved model").folder if model_dir else data_dir,
    )
    if model.target != QUANTITY:
        raise InputError(
            f"This model estimates {model.target}, so it cannot forecast demand."
        )
    return model
