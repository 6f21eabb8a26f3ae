"""Business rules for a run. Override individual settings with ``dataclasses.replace``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from peerlift.columns import BUYING_STATUSES

# Size classes, in the order in which contact weights are listed.
SIZES = ("XLarge", "Large", "Medium", "Small", "Outliers")


@dataclass(frozen=True)
class SizePool:
    """Tiers pooled for size segmentation, and their percentile thresholds.

    ``size_levels`` are the upper bounds of Small, Medium and, if given, Large among the clinics
    below the outlier threshold; the rest are ``top_size``. Only ``assortment_sizes`` are segmented
    further by the number of categories a clinic lists.
    """

    name: str
    tiers: tuple[str, ...]
    outlier_level: float
    size_levels: tuple[float, ...]
    top_size: str
    assortment_sizes: tuple[str, ...]


@dataclass(frozen=True)
class ContactRule:
    """Contact weights and frequencies for a tier group. Weights follow the order of ``SIZES``."""

    tier_group: str
    talk_weights: tuple[int, ...]
    visit_weights: tuple[int, ...]
    visit_every_days: int
    sample_every_months: int


# Tier pools and their percentile thresholds.
SIZE_POOLS = (
    SizePool(
        "AB",
        ("A", "B"),
        0.95,
        (0.33, 0.60, 0.90),
        "XLarge",
        ("Small", "Medium", "Large", "XLarge"),
    ),
    SizePool("C", ("C",), 0.97, (0.30, 0.70), "Large", ("Large",)),
)

# Contact weights and frequencies. Clinics without a tier group default to the last rule's frequencies.
CONTACT_RULES = (
    ContactRule("A", (5, 4, 3, 2, 1), (12, 9, 6, 3, 3), 30, 8),
    ContactRule("B", (4, 3, 2, 1, 1), (8, 6, 4, 2, 2), 45, 8),
    ContactRule("C", (3, 2, 1, 0, 0), (4, 3, 2, 1, 1), 60, 12),
)


@dataclass(frozen=True)
class Settings:
    """All parameters that determine a run's output, apart from the input data.

    There are two reference dates: ``run_date`` drives segmentation, action recency and the scheduled
    month, while everything else is relative to ``as_of``, the latest month of the sales spine.
    """

    run_date: date

    # Segmentation.
    size_pools: tuple[SizePool, ...] = SIZE_POOLS
    narrow_assortment_level: float = 0.25

    # Opportunity and forecast.
    min_peer_share: float = 0.2
    baseline_months_before_loss: tuple[int, int] = (5, 15)
    size_volume_opportunity: bool = False
    season_statuses: tuple[str, ...] = BUYING_STATUSES
    peer_season_weight: float = 0.5
    scored_month: int = 12

    # Contact policy.
    contact_rules: tuple[ContactRule, ...] = CONTACT_RULES
    education_every_months: int = 12
    days_if_never: int = 365
    just_visited_days: int = 14
    due_after: float = 0.85

    # Scores and quotas.
    overdue_bonus_points: float = 40.0
    overdue_bonus_cap: float = 20.0
    min_education_score: float = 25.0
    min_education_sales_6m: float = 300.0
    min_growth_factor: float = 0.1
    education_rate: float = 0.17
    sample_cap: int = 14

    # Minimum share of a clinic's sales for an item to be classified as emerging, established or dominant.
    emerging_share: float = 0.01
    established_share: float = 0.10
    dominant_share: float = 0.50

    def __post_init__(self) -> None:
        if not 1 <= self.scored_month <= 12:
            raise ValueError(
                f"scored_month must be from 1 to 12, not {self.scored_month}"
            )
        if self.sample_cap < 0:
            raise ValueError(
                f"sample_cap must not be negative, but is {self.sample_cap}"
            )
        for name in ("peer_season_weight", "education_rate", "narrow_assortment_level"):
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} must be from 0 to 1, not {getattr(self, name)}"
                )

    @property
    def run_month(self) -> date:
        return self.run_date.replace(day=1)


# Default planning cycle for the named queries.
DEFAULT_SETTINGS = Settings(run_date=date(2026, 9, 2))
