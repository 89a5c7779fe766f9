"""Run settings with the defaults the jobs use.

All dates are inclusive calendar days. Settings are frozen so a run cannot change them halfway.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class PanelSettings:
    """Settings of the inventory-driven (baseline) panel."""

    stay_start: date = date(2025, 7, 1)
    stay_end: date = date(2026, 2, 28)
    max_lead: int = 7
    price_start: date = date(2025, 7, 1)
    price_lookback_days: int = 90
    # A competitor series is dropped when more than this share (in percent) of its rows is missing.
    sparse_missing_pct: float = 50.0
    clip_lower: float = 0.01
    clip_upper: float = 0.99

    @property
    def price_created_from(self) -> date:
        """First creation day of a quote that may still be the latest one known in the window."""
        return self.price_start - timedelta(days=self.price_lookback_days)


@dataclass(frozen=True)
class IntervalSettings:
    """Settings of the interval (no-imputation) feature panel."""

    decision_start: date = date(2025, 7, 1)
    price_start: date = date(2025, 7, 1)
    max_lead: int = 7
    trim_fraction: float = 0.2


@dataclass(frozen=True)
class EvaluationSettings:
    """Cross-validation and GLM settings of the model evaluation."""

    stay_start: date = date(2025, 7, 1)
    stay_end: date = date(2026, 2, 28)
    primary_target: str = "target_gross_rooms_pickup"
    secondary_target: str = "target_gross_bookings"
    split_scheme: str = "grouped_random_date_cv"
    seeds: tuple[int, ...] = (42, 52, 62)
    n_splits: int = 5
    inner_splits: int = 3
    min_train: int = 140
    min_test: int = 28
    inner_min_train: int = 80
    inner_min_test: int = 20
    comp_coverage: float = 0.55
    comp_coverage_count: int = 3
    max_glm_competitors: int = 5
    min_glm_features: int = 5
    alphas: tuple[float, ...] = (1e-4, 3e-4, 1e-3, 3e-3, 1e-2, 3e-2, 1e-1)

    @property
    def min_hotel_rows(self) -> int:
        return self.min_train + self.min_test
