"""Validated settings for sales line columns, history features, period boundaries and dataset splits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from tillcast.columns import QUANTITY, SALE_DATE, SERIES_KEY
from tillcast.errors import require_choice, require_count

LAGS = (1, 2, 3, 7, 14)
WINDOWS = (3, 7, 14, 28)
METRICS = ("mean", "sum", "std")
PERIOD_DAYS = 14
TEST_YEARS = (2025,)
HORIZON = 6
TIME_UNITS = ("months", "weeks", "years")

Years = int | Sequence[int]


@dataclass(frozen=True)
class LineLayout:
    """Names of the series key, date and quantity columns in a transaction table."""

    keys: Sequence[str] = SERIES_KEY
    date: str = SALE_DATE
    quantity: str = QUANTITY


@dataclass(frozen=True)
class HistorySpec:
    """The lag and rolling features to derive from a series' past values."""

    lags: Sequence[int] = LAGS
    windows: Sequence[int] = WINDOWS
    metrics: Sequence[str] = METRICS

    def __post_init__(self) -> None:
        for lag in self.lags:
            require_count(lag, "lag")
        for window in self.windows:
            require_count(window, "window")
        for metric in self.metrics:
            require_choice(metric, METRICS, "rolling metric")

    @property
    def columns(self) -> list[str]:
        """The feature column names: lags first, then the rolling metrics for each window."""
        lag_cols = [f"lag_{lag}" for lag in self.lags]
        rolling_cols = [
            f"rolling_{metric}_{window}"
            for window in self.windows
            for metric in self.metrics
        ]
        return list(dict.fromkeys(lag_cols + rolling_cols))

    @property
    def depth(self) -> int:
        """The maximum lookback across all lags and windows."""
        return max((*self.lags, *self.windows), default=0)


@dataclass(frozen=True)
class PeriodGrid:
    """Fixed-length periods of ``days`` days, with start dates aligned to ``anchor``."""

    days: int = PERIOD_DAYS
    anchor: dt.date | str | None = None

    def __post_init__(self) -> None:
        require_count(self.days, "period length")

    def or_anchored_at(self, default_anchor: dt.date | None) -> PeriodGrid:
        """Return this grid if it has an anchor, otherwise a copy anchored at ``default_anchor``."""
        return self if self.anchor else replace(self, anchor=default_anchor)


@dataclass(frozen=True)
class DatasetSettings:
    """Settings for building, splitting and preprocessing a training dataset.

    If ``split_unit`` is set, the test split is the last ``test_length`` months, weeks or years. Otherwise, it is
    ``test_years``. The validation split covers the ``valid_length`` units (or years) before the test split.
    """

    lags: Sequence[int] = LAGS
    windows: Sequence[int] = WINDOWS
    metrics: Sequence[str] = METRICS
    period_days: int = PERIOD_DAYS
    test_years: Years = TEST_YEARS
    split_unit: str | None = None
    test_length: int = 2
    valid_length: int = 0
    scaler: str = "robust"
    encoding: str = "label"

    def __post_init__(self) -> None:
        if self.split_unit is not None:
            require_choice(self.split_unit, TIME_UNITS, "time unit")
        require_count(self.test_length, "test length", minimum=0)
        require_count(self.valid_length, "validation length", minimum=0)

    @property
    def history(self) -> HistorySpec:
        """The lag and rolling feature specification."""
        return HistorySpec(self.lags, self.windows, self.metrics)

    @property
    def grid(self) -> PeriodGrid:
        """The period grid. It has no explicit anchor, so periods start on the earliest date in the data."""
        return PeriodGrid(self.period_days)
