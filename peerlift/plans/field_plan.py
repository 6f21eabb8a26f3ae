"""Build each territory's monthly actions from the forecast."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from peerlift.columns import CLINIC_ID, SERIES_KEYS, STATUS, TERRITORY, TIER
from peerlift.operators import allocation, opportunity, report, scoring
from peerlift.operators.windows import LargeGroups, Step, NativeWindows, WindowStrategy
from peerlift.plans.outlook import Facts, Outlook
from peerlift.session import get_max_task_rows
from peerlift.settings import Settings
from peerlift.sources.scratch import materialize_compact

# Series columns required by scoring, allocation and the report.
_FEATURE_COLUMNS = [
    *SERIES_KEYS,
    *allocation.CLINIC_ATTRIBUTES,
    *scoring.PERCENTILE_FEATURES.values(),
    TIER,
    STATUS,
    "days_since_education",
    "education_freq_months",
    "opp_next_month",
    "final_monthly_opportunity_volume",
    "new_expected_12_months_sales",
    "new_expected_12_months_volume",
    "trailing_sales",
    "clinic_trailing_sales",
    "dc_share_pct",
    "clinic_disease_rank",
]

_IN_TERRITORY = f"{TERRITORY} IS NOT NULL"


@dataclass
class FieldPlan:
    """Scoring and allocation pipeline. Builds only the scored month of the twelve-month forecast.

    Recently sampled clinics in ``prior_pool`` are excluded from sample allocation.
    """

    outlook: Outlook
    prior_pool: DataFrame | None = None

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str, settings: Settings) -> FieldPlan:
        return cls(Outlook.over(spark, data_dir, settings, Facts.RECOMMENDATIONS))

    @property
    def settings(self) -> Settings:
        return self.outlook.settings

    def with_actions(self, df: DataFrame) -> DataFrame:
        """Left join each clinic's territory and action history. Clinics with no action record get nulls."""
        return df.join(self.outlook.sources.actions, CLINIC_ID, "left")

    @cached_property
    def _large_territories(self) -> LargeGroups | None:
        profile = self.outlook.profile
        if self.outlook.sizes.series <= get_max_task_rows(profile.sparkSession):
            return None
        return LargeGroups.find(self.with_actions(profile), [TERRITORY])

    def by_territory(
        self, transform: Step, materialized_df: DataFrame | None = None
    ) -> DataFrame:
        """Apply a per-territory transform to ``features``, or to a materialized subset of it if given."""

        def repartition_and_apply(df: DataFrame, windows: WindowStrategy) -> DataFrame:
            if isinstance(windows, NativeWindows) and self.outlook.series_tasks:
                windows = NativeWindows(self.outlook.series_tasks)
                df = windows.colocate(df, [TERRITORY])
            return transform(df, windows)

        if self._large_territories is None:
            return repartition_and_apply(
                self.features if materialized_df is None else materialized_df,
                NativeWindows(),
            )
        return self._large_territories.apply(
            (
                materialize_compact(self.features)
                if materialized_df is None
                else materialized_df
            ),
            repartition_and_apply,
        )

    @cached_property
    def features(self) -> DataFrame:
        """One row per series for the scored month, with the features that need no territory-level comparison."""
        settings = self.settings
        df = self.outlook.forecast(
            self.with_actions(self.outlook.targets), [settings.scored_month]
        )
        df = scoring.contact_policy(scoring.add_action_recency(df, settings), settings)
        df = allocation.rank_within_clinic(
            scoring.score_features(opportunity.add_category_share(df))
        )
        return df.selectExpr(*_FEATURE_COLUMNS)

    def scores(self, features: DataFrame, windows: WindowStrategy) -> DataFrame:
        """Add percentile ranks and education scores."""
        return scoring.add_education_score(
            scoring.percentile_score(features, windows), self.settings, windows
        )

    def educations(self, features: DataFrame, windows: WindowStrategy) -> DataFrame:
        """Add scores and flag the series selected for education."""
        return allocation.allocate_education(
            self.scores(features, windows), self.settings, windows
        )

    def eligibility(self, features: DataFrame) -> DataFrame:
        """Return one row per clinic assigned to a territory, with its totals and action eligibility."""
        clinics = allocation.aggregate_by_clinic(
            features.filter(_IN_TERRITORY), self.settings
        )
        return allocation.add_action_eligibility(
            allocation.with_prior_pool(clinics, self.prior_pool), self.settings
        )

    def samples(self, features: DataFrame) -> DataFrame:
        """Compute ``eligibility`` and flag the clinics selected for samples."""
        return allocation.allocate_samples(
            self.eligibility(features), self.settings, self.outlook.clinic_windows
        )

    @cached_property
    def actions(self) -> DataFrame:
        """One row per series assigned to a territory, with its action, classification and ranks."""

        def allocate_and_rank(
            features: DataFrame, windows: WindowStrategy
        ) -> DataFrame:
            return allocation.rank_within_territory(
                self.educations(features, windows), windows
            )

        assigned_features = materialize_compact(self.features.filter(_IN_TERRITORY))
        clinics = allocation.add_territory_counts(
            self.samples(assigned_features), self.outlook.clinic_windows
        )
        actions = allocation.assign_actions(
            self.by_territory(allocate_and_rank, assigned_features), clinics
        )
        return allocation.classify_opportunity(actions, self.settings)

    @cached_property
    def recommendations(self) -> DataFrame:
        """``actions`` enriched with names and territory codes from the directory."""
        return self.outlook.shared(
            report.with_directory(self.actions, self.outlook.sources.directory)
        )
