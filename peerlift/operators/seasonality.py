"""Compute seasonality as each calendar month's share of a series' or peer group's purchases."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from peerlift.columns import (
    BUYING_STATUSES,
    CLINIC_ID,
    ITEM_KEYS,
    MEASURES,
    MONTH,
    PEER_GROUP_KEYS,
    SERIES_KEYS,
    STATUS,
    Measure,
    per_measure,
)
from peerlift.functions.frames import aggregate, derive_columns, repartition_by_keys
from peerlift.functions.literals import literal, is_in
from peerlift.functions.months import add_months, in_trailing_year
from peerlift.functions.numbers import safe_divide
from peerlift.operators.condensing import aggregate_spine
from peerlift.operators.series import (
    HAS_AMOUNT,
    SeriesAggregation,
    combine_aggregations,
    period_sums_agg,
    trailing_year_agg,
)
from peerlift.operators.windows import over

_PEER_ITEM_KEYS = [*PEER_GROUP_KEYS, *ITEM_KEYS]
_SEASON_SUMS = [f"{period}_{m}" for period in ("buying", "trailing") for m in MEASURES]
_BUYING_SUM_EXPRS = per_measure(lambda m: {f"buying_{m}": f"sum(buying_{m})"})


def filter_buying_rows(
    spine: DataFrame, statuses: Sequence[str] = BUYING_STATUSES
) -> DataFrame:
    """Return the rows used to estimate seasonality, filtering on each row's own status."""
    amount_exprs = [f"{m.source} AS buying_{m}" for m in MEASURES]
    return spine.filter(is_in(STATUS, statuses)).selectExpr(
        *SERIES_KEYS, f"month({MONTH}) AS month_number", *amount_exprs
    )


def buying_months(
    spine: DataFrame, statuses: Sequence[str] = BUYING_STATUSES
) -> DataFrame:
    """Sum ``filter_buying_rows`` by calendar month across years, giving at most 12 rows per clinic and item."""
    return aggregate_spine(
        filter_buying_rows(spine, statuses),
        [*SERIES_KEYS, "month_number"],
        _BUYING_SUM_EXPRS,
    )


def season_sums(
    spine: DataFrame, as_of: date, statuses: Sequence[str], hold_out_months: int = 0
) -> DataFrame:
    """Compute all-time ``buying_*`` sums and 12-month ``trailing_*`` sums per series and calendar month.

    Rows flagged ``in_buying`` match ``buying_months``, except that the last ``hold_out_months`` are excluded.
    """
    in_training_set = f"{is_in(STATUS, statuses)} AND {MONTH} <= {literal(add_months(as_of, -hold_out_months))}"
    sums_agg = combine_aggregations(
        period_sums_agg("buying", in_training_set), trailing_year_agg(as_of)
    )
    filtered = spine.filter(
        f"{in_training_set} OR {HAS_AMOUNT} AND {in_trailing_year(as_of)}"
    )
    filtered = filtered.select(
        *SERIES_KEYS, MONTH, STATUS, *(m.source for m in MEASURES)
    )
    return aggregate_spine(
        derive_columns(filtered, month_number=f"month({MONTH})"),
        [*SERIES_KEYS, "month_number"],
        sums_agg.partial,
    )


def _compute_month_shares(
    monthly_sums: DataFrame,
    keys: Sequence[str],
    prefix: str,
    total_predicate: str = "true",
) -> DataFrame:
    """Compute monthly shares, which are null if the total is exactly 0. Product returns may push them outside [0, 1]."""

    def share_exprs(m: Measure) -> dict[str, str]:
        total = f"sum(IF({total_predicate}, buying_{m}, NULL)) {over(keys)}"
        return {f"{prefix}_{m}_distribution_monthly": safe_divide(f"buying_{m}", total)}

    return derive_columns(monthly_sums, per_measure(share_exprs)).drop(
        *_BUYING_SUM_EXPRS
    )


def compute_clinic_distributions(monthly_sums: DataFrame) -> DataFrame:
    """Compute seasonal shares for each series and calendar month in the output of ``buying_months``."""
    return _compute_month_shares(monthly_sums, SERIES_KEYS, "clinic")


def compute_cluster_distributions(
    purchases: DataFrame, peer_groups: DataFrame
) -> DataFrame:
    """Compute seasonal shares per peer group and item from ``filter_buying_rows`` or ``buying_months``."""
    monthly_sums = aggregate(
        purchases.join(peer_groups, CLINIC_ID),
        [*_PEER_ITEM_KEYS, "month_number"],
        _BUYING_SUM_EXPRS,
    )
    return _compute_month_shares(monthly_sums, _PEER_ITEM_KEYS, "cluster")


def single_season_agg(
    as_of: date,
    month_number: int,
    measures: Sequence[Measure] = MEASURES,
    statuses: Sequence[str] = BUYING_STATUSES,
) -> SeriesAggregation:
    """Build the equivalent of ``aggregate_all_seasons`` for one calendar month, cheap enough for the shared scan."""
    in_month = f"month({MONTH}) = {month_number}"
    is_buying = is_in(STATUS, statuses)
    sums_agg = combine_aggregations(
        period_sums_agg("buying", is_buying, measures),
        period_sums_agg("season_buying", f"{in_month} AND {is_buying}", measures),
        period_sums_agg("season_trailing", f"{in_month} AND {in_trailing_year(as_of)}"),
    )
    struct_fields = ", ".join(f"'{name}', season_{name}" for name in _SEASON_SUMS)

    def add_seasons_map(profile: DataFrame) -> DataFrame:
        temp_columns = [column for column in sums_agg.final if "season_" in column]
        return derive_columns(
            profile, seasons=f"map({month_number}, named_struct({struct_fields}))"
        ).drop("in_buying", *temp_columns)

    return replace(sums_agg, finish=add_seasons_map)


def aggregate_all_seasons(
    monthly_sums: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Roll up ``season_sums`` per series into ``buying_*`` totals and a ``seasons`` map of calendar month to sums."""
    return aggregate(
        repartition_by_keys(monthly_sums, SERIES_KEYS, num_partitions),
        SERIES_KEYS,
        _BUYING_SUM_EXPRS,
        seasons=f"map_from_entries(collect_list(struct(month_number, struct({', '.join(_SEASON_SUMS)}))))",
    )


def peer_seasons(profile: DataFrame) -> DataFrame:
    """Compute the same shares as ``compute_cluster_distributions`` from a profile with ``seasons`` and peer groups.

    The profile may contain only some months, so each series' total is included as sentinel month 0.
    """
    total_entry = "map(0, struct(buying_sales, buying_volume, NULL AS trailing_sales, NULL AS trailing_volume))"
    buyers = profile.filter(
        "cluster IS NOT NULL AND coalesce(buying_sales, buying_volume) IS NOT NULL"
    )
    exploded = buyers.selectExpr(
        *_PEER_ITEM_KEYS,
        f"explode(map_concat(seasons, {total_entry})) AS (month_number, season)",
    )
    monthly_sums = aggregate(
        exploded.selectExpr("*", "season.*"),
        [*_PEER_ITEM_KEYS, "month_number"],
        _BUYING_SUM_EXPRS,
    )
    return _compute_month_shares(
        monthly_sums, _PEER_ITEM_KEYS, "cluster", "month_number = 0"
    )
