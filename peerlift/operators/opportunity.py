"""Estimate how much more of each item a clinic could buy, based on peer benchmarks or its own history.

These operators add columns to a series profile. Their windows are partitioned by clinic or peer group
with one row per item, so window size is bounded by the size of the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from peerlift.columns import (
    CATEGORY,
    CLINIC_ID,
    ITEM_KEYS,
    NEVER_BOUGHT,
    PEER_GROUP_KEYS,
    SALES,
    SPECIES,
    Measure,
    per_measure,
)
from peerlift.functions.frames import aggregate, derive_columns
from peerlift.functions.numbers import snap_to_zero, positive_part, safe_divide
from peerlift.functions.statuses import is_lost
from peerlift.operators.windows import UNBOUNDED_FRAME, over
from peerlift.settings import Settings

# A clinic average within this tolerance of the peer average is treated as equal to it.
_TIE_TOLERANCE = 1e-7

# Peer means are doubles; a total this small relative to their absolute sum is rounding error and counts as zero.
_CANCELLATION_TOLERANCE = 1e-14


def _top_seller_expr(m: Measure, *extra_fields: str) -> str:
    """Return SQL for the clinic's best seller of the trailing year, as a struct. Ties go to the lowest item key."""
    fields = [
        "NOT in_trailing",
        f"trailing_{m} IS NULL",
        f"-trailing_{m}",
        *ITEM_KEYS,
        *extra_fields,
    ]
    return f"min(struct({', '.join(fields)}))"


def get_top_item(profile: DataFrame) -> DataFrame:
    """Return one row per clinic, with its best-selling item and that item's trailing-year sales."""
    return aggregate(
        profile, [CLINIC_ID], top=_top_seller_expr(SALES, "trailing_sales")
    ).selectExpr(
        CLINIC_ID,
        f"top.{CATEGORY} AS top_category",
        f"top.{SPECIES} AS top_species",
        "top.trailing_sales AS top_sales_12m",
    )


def add_series_mix(profile: DataFrame, **clinic_aggs: str) -> DataFrame:
    """Add the trailing-year monthly average, the clinic's total and the item's share of that total.

    ``clinic_aggs`` specifies additional clinic-level aggregates to compute in the same pass.
    """
    clinic_aggs |= per_measure(lambda m: {f"clinic_trailing_{m}": f"sum(trailing_{m})"})
    return derive_columns(
        derive_columns(
            profile,
            {name: f"{sql} {over([CLINIC_ID])}" for name, sql in clinic_aggs.items()},
        ),
        per_measure(lambda m: {f"clinic_avg_monthly_{m}": f"double(trailing_{m}) / 12"})
        | per_measure(
            lambda m: {f"clinic_total_avg_{m}": f"double(clinic_trailing_{m}) / 12"}
        )
        | per_measure(
            lambda m: {
                f"clinic_dc_share{m.suffix}": safe_divide(
                    f"trailing_{m}", f"clinic_trailing_{m}"
                )
            }
        ),
    )


def add_category_share(mix: DataFrame) -> DataFrame:
    """Add ``dc_share_pct``, the share shown to reps. It is a fraction, and 0 unless the clinic's total is positive."""
    return derive_columns(
        mix,
        dc_share_pct="IF(clinic_trailing_sales > 0, coalesce(clinic_dc_share, 0D), 0D)",
    )


def compute_peer_benchmark(segmented: DataFrame) -> DataFrame:
    """Compute each item's mean over the peer group's clinics that list it, and its share of the group total."""
    means = aggregate(
        segmented.filter("in_trailing AND cluster IS NOT NULL"),
        [*PEER_GROUP_KEYS, *ITEM_KEYS],
        per_measure(
            lambda m: {
                f"cluster_avg_monthly_{m}": safe_divide(
                    f"sum(trailing_{m})", f"12 * count(trailing_{m})"
                )
            }
        ),
    )

    def share_exprs(m: Measure) -> dict[str, str]:
        # Order the window so that the floating-point sum is deterministic.
        mean = f"cluster_avg_monthly_{m}"
        window = over(PEER_GROUP_KEYS, ITEM_KEYS, UNBOUNDED_FRAME)
        total = f"sum({mean}) {window}"
        is_nonzero = (
            f"abs({total}) > {_CANCELLATION_TOLERANCE} * sum(abs({mean})) {window}"
        )
        return {
            f"cluster_dc_share{m.suffix}": f"IF({is_nonzero}, {safe_divide(mean, total)}, NULL)"
        }

    return derive_columns(means, per_measure(share_exprs))


def add_peer_gap(benchmarked: DataFrame) -> DataFrame:
    """Add the product mix, the top item's gap to its peer average, and the clinic's potential total and share."""

    def gap_exprs(m: Measure) -> dict[str, str]:
        shortfall = positive_part(
            f"top_{m}.cluster_avg_monthly_{m} - double(top_{m}.trailing_{m}) / 12"
        )
        return {
            f"top_category{m.suffix}": f"top_{m}.{CATEGORY}",
            f"top_species{m.suffix}": f"top_{m}.{SPECIES}",
            f"is_top_{m}": f"{CATEGORY} = top_{m}.{CATEGORY} AND {SPECIES} = top_{m}.{SPECIES}",
            f"{m}_gap": f"IF(is_top_{m}, {shortfall}, NULL)",
            f"new_total_{m}": f"clinic_total_avg_{m} + {shortfall}",
            f"max_share{m.suffix}": f"greatest(clinic_dc_share{m.suffix}, cluster_dc_share{m.suffix})",
        }

    top_aggs = per_measure(
        lambda m: {
            f"top_{m}": _top_seller_expr(m, f"trailing_{m}", f"cluster_avg_monthly_{m}")
        }
    )
    return derive_columns(
        add_series_mix(benchmarked, **top_aggs), per_measure(gap_exprs)
    ).drop(*top_aggs)


def add_yoy_trend(profile: DataFrame) -> DataFrame:
    """Add the prior-year monthly average and the year-over-year change as a fraction."""

    def trend_exprs(m: Measure) -> dict[str, str]:
        change = snap_to_zero(
            safe_divide(
                f"double(trailing_{m}) / 12 - ly_monthly_{m}", f"ly_monthly_{m}"
            ),
            below=1e-9,
        )
        return {
            f"ly_monthly_{m}": f"coalesce({safe_divide(f'prior_{m}', f'prior_{m}_months')}, 0D)",
            f"trend_pct{m.suffix}": f"IF(prior_{m} > 0, {change}, 0D)",
        }

    return derive_columns(profile, per_measure(trend_exprs))


def estimate_opportunity(gaps: DataFrame, m: Measure, settings: Settings) -> DataFrame:
    """Add the expected monthly amount, the resulting opportunity, and the rule applied (``<measure>_basis``).

    The expected amount is the full pre-loss baseline for a lost series, 0 for a never-bought item with a low
    peer share, and the current average for a top item at or above its peers. Otherwise it is the clinic's
    new total times the greater of the clinic and peer shares, which may be below the current average.
    """
    basis = f"{m}_basis"
    average = f"clinic_avg_monthly_{m}"
    expected = f"new_expected_monthly_{m}"
    is_niche = f"current_status = '{NEVER_BOUGHT}' AND cluster_dc_share{m.suffix} < {settings.min_peer_share}"
    return derive_columns(
        gaps,
        {
            basis: f"""CASE WHEN {is_lost("current_status")} AND lost_monthly_{m} IS NOT NULL THEN 'win back'
                            WHEN {is_niche} THEN 'niche'
                            WHEN is_top_{m} AND {average} >= cluster_avg_monthly_{m} - {_TIE_TOLERANCE} THEN 'hold'
                            ELSE 'peers' END""",
            expected: f"""CASE {basis} WHEN 'win back' THEN lost_monthly_{m}
                                       WHEN 'niche' THEN 0D
                                       WHEN 'hold' THEN {average}
                                       ELSE max_share{m.suffix} * new_total_{m} END""",
            f"opportunity{m.suffix}": snap_to_zero(
                f"{expected} - IF({basis} = 'win back', 0D, {average})"
            ),
        },
    )
