"""Build the twelve-month forecast from the sales spine."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date
from enum import Flag, auto
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from peerlift.columns import (
    CLINIC_ID,
    ITEM_KEYS,
    MEASURES,
    PEER_GROUP_KEYS,
    SALES,
    SERIES_KEYS,
    TIER,
    VOLUME,
)
from peerlift.functions.frames import derive_columns, collect_aggregates
from peerlift.functions.months import add_months
from peerlift.operators import (
    forecast,
    losses,
    opportunity,
    seasonality,
    segmentation,
    series,
)
from peerlift.operators.condensing import get_spine_task_count
from peerlift.operators.windows import WindowStrategy, choose_window_strategy_by_size
from peerlift.session import broadcast_if_small, fits_broadcast, get_task_count
from peerlift.settings import SIZES, Settings
from peerlift.sources.scratch import materialize, materialize_compact
from peerlift.sources.tables import Sources

BAND_COLUMNS = [
    "cluster_volume",
    "sales_segment_in_cluster",
    "volume_segment_in_cluster",
]
NEXT_STEP_COLUMNS = [
    "next_step_cluster",
    "next_step_cluster_volume",
    "next_step_segment",
    "next_step_segment_volume",
]

_MAX_PEER_GROUPS = 3 * len(SIZES)
_PROFILE_SETTINGS = (
    "run_month",
    "baseline_months_before_loss",
    "scored_month",
    "size_volume_opportunity",
)


class Facts(Flag):
    """Metrics to compute in the series profile. Selecting fewer makes the spine scan cheaper.

    Without ``VOLUMES``, volume (in pounds) is aggregated only where the opportunity requires it. Select
    at most one seasonality option; ``EARLIER_SEASONS`` holds out the trailing year for backtests.
    """

    RUN_YEAR = auto()
    TRAILING_YEAR = auto()
    PRIOR_YEAR = auto()
    LABELS = auto()
    LOSSES = auto()
    LAST_PURCHASE = auto()
    SCORED_SEASON = auto()
    ALL_SEASONS = auto()
    EARLIER_SEASONS = auto()
    VOLUMES = auto()

    SEGMENTS = RUN_YEAR | VOLUMES
    PEERS = RUN_YEAR | TRAILING_YEAR
    OPPORTUNITY = PEERS | LOSSES
    FORECAST = OPPORTUNITY | LABELS | ALL_SEASONS
    RECOMMENDATIONS = OPPORTUNITY | LABELS | SCORED_SEASON
    EVERYTHING = FORECAST | PRIOR_YEAR | LAST_PURCHASE | VOLUMES


_TWELVE_SEASONS = Facts.ALL_SEASONS | Facts.EARLIER_SEASONS


@dataclass
class Outlook:
    """Pipeline steps that depend only on the spine. Each is built on first access and reused downstream.

    The spine is aggregated once into the materialized ``profile``. Downstream steps work on one row
    per series or per clinic and stay lazy, so Spark can prune unused columns.
    Set ``store_steps`` when producing multiple outputs, so that shared steps are computed only once.
    """

    sources: Sources
    settings: Settings
    facts: Facts = Facts.EVERYTHING
    store_steps: bool = False

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        settings: Settings,
        metrics: Facts = Facts.EVERYTHING,
    ) -> Outlook:
        return cls(Sources.parquet(spark, data_dir), settings, metrics)

    def under(self, settings: Settings) -> Outlook:
        """Return a copy with new settings, reusing the materialized profile unless the changes affect it."""
        new_outlook = replace(self, settings=settings)
        if all(
            getattr(settings, name) == getattr(self.settings, name)
            for name in _PROFILE_SETTINGS
        ):
            new_outlook.months, new_outlook.profile, new_outlook.sizes = (
                self.months,
                self.profile,
                self.sizes,
            )
            if Facts.LOSSES in self.facts:
                new_outlook.baselines = self.baselines
        return new_outlook

    def shared(self, df: DataFrame) -> DataFrame:
        """Materialize a result shared by several of the nine output tables, if ``store_steps`` is set."""
        return materialize_compact(df) if self.store_steps else df

    @cached_property
    def months(self) -> list[date]:
        return series.get_distinct_months(self.sources.spine)

    @property
    def as_of(self) -> date:
        return self.months[-1]

    @cached_property
    def profile(self) -> DataFrame:
        """One row per series, with the metrics selected in ``facts``."""
        spine = self.sources.spine
        if not self.facts & _TWELVE_SEASONS:
            return materialize_compact(
                series.build_series_profile(spine, *self._folds())
            )
        seasons = seasonality.aggregate_all_seasons(
            self.season_sums, get_spine_task_count(spine)
        )
        profile = series.build_series_profile(
            spine, *self._folds(), partition_by=SERIES_KEYS
        )
        return materialize_compact(
            profile.join(seasons.hint("merge"), SERIES_KEYS, "left")
        )

    @cached_property
    def season_sums(self) -> DataFrame:
        """Totals per series and calendar month. Only the distribution tables include months with no sales."""
        spine = (
            self.sources.spine
            if self.store_steps
            else self.sources.spine.filter(series.HAS_AMOUNT)
        )
        holdout_months = 12 if Facts.EARLIER_SEASONS in self.facts else 0
        return self.shared(
            seasonality.season_sums(
                spine, self.as_of, self.settings.season_statuses, holdout_months
            )
        )

    def _folds(self) -> Iterator[series.SeriesAggregation]:
        metrics, settings = self.facts, self.settings
        measures = (
            MEASURES
            if Facts.VOLUMES in metrics or settings.size_volume_opportunity
            else [SALES]
        )
        if Facts.RUN_YEAR in metrics:
            yield series.run_year_agg(settings.run_month, measures)
        if Facts.TRAILING_YEAR in metrics:
            yield series.trailing_year_agg(self.as_of, measures)
        if Facts.PRIOR_YEAR in metrics:
            yield series.prior_year_agg(self.as_of)
        if Facts.LABELS in metrics:
            yield series.latest_labels_agg()
        if Facts.LOSSES in metrics:
            yield losses.first_loss_agg(
                self.months, settings.baseline_months_before_loss
            )
            yield series.month_status_agg(self.as_of, "current_status")
        if Facts.LAST_PURCHASE in metrics:
            yield series.last_purchase_agg()
        if metrics & _TWELVE_SEASONS:
            yield series.last_month_agg()
        if Facts.SCORED_SEASON in metrics:
            scored_calendar_month = add_months(self.as_of, settings.scored_month).month
            yield seasonality.single_season_agg(
                self.as_of, scored_calendar_month, measures, settings.season_statuses
            )

    @cached_property
    def sizes(self) -> Row:
        """Row counts and cardinality estimates used to choose broadcast joins and window strategies."""
        return collect_aggregates(
            self.profile,
            series="count(*)",
            clinics=f"approx_count_distinct({CLINIC_ID})",
            items=f"approx_count_distinct(xxhash64({', '.join(ITEM_KEYS)}))",
            lost_series=(
                "count(lost_start_month)"
                if Facts.LOSSES in self.facts
                else "count(NULL)"
            ),
        )

    @cached_property
    def series_tasks(self) -> int | None:
        """Task count for sorting a large series table. Spark would estimate from compressed size and use too few."""
        return get_task_count(self.profile.sparkSession, self.sizes.series)

    @cached_property
    def clinic_windows(self) -> WindowStrategy:
        """Window strategy for any table with one row per clinic."""
        return choose_window_strategy_by_size(
            self.profile.sparkSession, self.sizes.clinics
        )

    @cached_property
    def rates(self) -> DataFrame:
        return segmentation.compute_clinic_run_rate(self.profile)

    @cached_property
    def thresholds(self) -> DataFrame:
        return segmentation.with_size_thresholds(
            self.rates, self.settings, self.clinic_windows.percentiles
        )

    @cached_property
    def sized(self) -> DataFrame:
        """One row per clinic, with its size segments. Materialized so the thresholds are computed only once."""
        return materialize(
            segmentation.assign_size_segments(self.thresholds, self.settings)
        )

    @cached_property
    def labelled(self) -> DataFrame:
        return segmentation.assign_assortment_segments(
            self.sized, self.settings, self.clinic_windows
        )

    @cached_property
    def segments(self) -> DataFrame:
        """One row per clinic, with its segments, in-cluster bands and next-step segments."""
        return self.shared(
            segmentation.next_step(
                segmentation.assign_in_cluster_bands(self.labelled, self.clinic_windows)
            )
        )

    @cached_property
    def grouped(self) -> DataFrame:
        """The profile with peer group keys, null for clinics with no rows in the year up to the run month."""
        return self._with_peer_groups(self.profile)

    def _with_peer_groups(self, profile: DataFrame) -> DataFrame:
        peer_groups = self.sized.selectExpr(CLINIC_ID, *PEER_GROUP_KEYS)
        return profile.join(
            broadcast_if_small(peer_groups, self.sizes.clinics), CLINIC_ID, "left"
        )

    def with_segments(self, df: DataFrame) -> DataFrame:
        """Left join each clinic's bands, next-step segments and tier (as ``clinic_tier``) for the output tables."""
        clinic_segments = self.segments.selectExpr(
            CLINIC_ID, f"{TIER} AS clinic_tier", *BAND_COLUMNS, *NEXT_STEP_COLUMNS
        )
        return df.join(clinic_segments, CLINIC_ID, "left")

    @cached_property
    def buying_months(self) -> DataFrame:
        if self.store_steps:
            return self.season_sums.filter("in_buying").select(
                *SERIES_KEYS, "month_number", "buying_sales", "buying_volume"
            )
        return seasonality.buying_months(
            self.sources.spine, self.settings.season_statuses
        )

    @cached_property
    def peer_distributions(self) -> DataFrame:
        """Seasonality per peer group. Avoids shuffling the spine when the peer groups can be broadcast."""
        peer_groups = self.sized.filter("cluster IS NOT NULL").selectExpr(
            CLINIC_ID, *PEER_GROUP_KEYS
        )
        if (
            fits_broadcast(peer_groups.sparkSession, self.sizes.clinics)
            and not self.store_steps
        ):
            buying_df = seasonality.filter_buying_rows(
                self.sources.spine, self.settings.season_statuses
            )
        else:
            buying_df = self.buying_months
        return self.shared(
            seasonality.compute_cluster_distributions(
                buying_df, broadcast_if_small(peer_groups, self.sizes.clinics)
            )
        )

    @cached_property
    def benchmark(self) -> DataFrame:
        return opportunity.compute_peer_benchmark(self.grouped)

    @cached_property
    def baselines(self) -> DataFrame:
        """The profile with the pre-loss baseline for each lost series."""
        spine = self.sources.spine
        lost_series_count = self.sizes.lost_series
        return losses.add_pre_loss_baseline(
            self.profile,
            spine,
            self.as_of,
            self.settings,
            lost_series_count,
            self.series_tasks,
        )

    @cached_property
    def gaps(self) -> DataFrame:
        """Each series' gap to its peer benchmark. ``is_sized`` flags those with trailing-year rows and a tier group."""
        df = (
            self._with_peer_groups(self.baselines)
            if Facts.LOSSES in self.facts
            else self.grouped
        )
        benchmarked = df.join(
            self._per_peer_item(self.benchmark), [*PEER_GROUP_KEYS, *ITEM_KEYS], "left"
        )
        if self.series_tasks:
            # Spark skips this shuffle if the rows still have the same partitioning as the baselines.
            benchmarked = benchmarked.repartition(self.series_tasks, CLINIC_ID)
        return derive_columns(
            opportunity.add_peer_gap(benchmarked),
            is_sized="in_trailing AND tier_group IS NOT NULL",
        )

    def _per_peer_item(self, lookup_df: DataFrame, rows_per_key: int = 1) -> DataFrame:
        """Broadcast a lookup keyed by peer group and item if it is small enough; it grows only with the catalogue."""
        return broadcast_if_small(
            lookup_df, _MAX_PEER_GROUPS * self.sizes["items"] * rows_per_key
        )

    @cached_property
    def opportunity(self) -> DataFrame:
        """Estimated opportunity per series. Volume opportunity is null unless ``size_volume_opportunity`` is set."""
        df = opportunity.estimate_opportunity(self.gaps, SALES, self.settings)
        if self.settings.size_volume_opportunity:
            return self.shared(
                opportunity.estimate_opportunity(df, VOLUME, self.settings)
            )
        return self.shared(derive_columns(df, opportunity_volume="double(NULL)"))

    @cached_property
    def targets(self) -> DataFrame:
        return forecast.annual_targets(self.opportunity)

    @cached_property
    def peer_seasons(self) -> DataFrame:
        """The materialized peer distributions if ``store_steps`` is set; otherwise the same shares from the profile."""
        return (
            self.peer_distributions
            if self.store_steps
            else seasonality.peer_seasons(self.grouped)
        )

    def inputs(
        self, df: DataFrame, months_ahead: Sequence[int] = forecast.HORIZON
    ) -> DataFrame:
        """Expand series with peer group keys to one row per forecast month and add their seasonal inputs."""
        peer_seasons = self._per_peer_item(self.peer_seasons, len(forecast.HORIZON) + 1)
        return forecast.add_forecast_inputs(
            forecast.build_forecast_scaffold(df, self.as_of, months_ahead), peer_seasons
        )

    def forecast(
        self, targets: DataFrame, months_ahead: Sequence[int] = forecast.HORIZON
    ) -> DataFrame:
        """Expand ``targets`` into a monthly opportunity forecast. Join any clinic- or series-level data first."""
        return forecast.forecast_opportunity(
            self.inputs(targets, months_ahead), self.settings
        )
