"""Vectorized model scoring on Arrow batches inside Spark tasks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.columns import named

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Scorer:
    """A model's prediction function and its input column names.

    ``predict`` receives one array of doubles per name in ``inputs``, with NaN for null and 0 or 1 for booleans, and
    returns one score per row.
    """

    inputs: Sequence[str]
    predict: Callable[[Features], np.ndarray]

    def score(self, batch: pa.StructArray) -> pa.Array:
        """Return one score per row of an Arrow batch."""
        return pa.array(
            np.broadcast_to(self.predict(as_features(batch, self.inputs)), len(batch)),
            pa.float64(),
        )

    def column(self) -> Column:
        """Return a column expression that scores each row of a batch or streaming DataFrame."""

        @F.arrow_udf("double")
        def score(batch: pa.Array) -> pa.Array:
            return self.score(batch)

        return score(F.struct([named(name) for name in self.inputs] or [F.lit(0)]))


def as_features(batch: pa.StructArray, names: Sequence[str]) -> dict[str, np.ndarray]:
    """Convert the named fields of an Arrow batch to the feature arrays a scorer expects."""
    return {name: as_numbers(batch.field(name)) for name in names}


def as_numbers(values: pa.Array) -> np.ndarray:
    """Convert a numeric or boolean Arrow array to a float64 NumPy array, with NaN for null."""
    return values.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
