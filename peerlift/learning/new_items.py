"""Recommend items that a clinic has never bought but is likely to buy.

Clinics are segmented by their purchases of a few marker items, chosen to split the clinics most evenly. Naive
Bayes estimates each item's purchase odds from its popularity and those markers. Clinics in a segment share one
ranking of the catalogue, and each clinic reads only enough of it to skip the items it already buys. The model
is therefore a table that grows linearly with the catalogue, and the cost is linear in the number of purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from peerlift.columns import (
    CATEGORY,
    CLINIC_ID,
    ITEM_KEYS,
    MONTH,
    SALES,
    SERIES_KEYS,
    SPECIES,
)
from peerlift.functions.frames import aggregate, derive_columns
from peerlift.functions.literals import literal, literals
from peerlift.functions.months import add_months
from peerlift.operators.series import get_latest_month
from peerlift.operators.windows import over, choose_window_strategy_by_size
from peerlift.sources.scratch import materialize, materialize_lookup

_NUM_MARKERS = 8
# Markers are correlated, so each is down-weighted relative to an independent feature.
_MARKER_WEIGHT = 0.5
# Pseudo-count of average clinics added to each item's buyers, to smooth the estimates for rare items.
_PRIOR_CLINICS = 10


def recommend_new_items(
    spine: DataFrame, count: int = 3, hold_out: int = 6
) -> DataFrame:
    """Return each buying clinic's top ``count`` unpurchased items as of the cutoff, ``hold_out`` months back.

    ``score`` is the log odds that a clinic in the same segment buys the item. ``adopted`` flags whether the
    clinic bought it after the cutoff, and is not used in scoring.
    """
    cutoff = literal(add_months(get_latest_month(spine), -hold_out))
    purchases = materialize(
        aggregate(
            spine.filter(f"{SALES.source} > 0"),
            SERIES_KEYS,
            known=f"min({MONTH}) <= {cutoff}",
        )
    )
    known_purchases = purchases.filter("known")
    n_clinics = known_purchases.select(CLINIC_ID).distinct().count()
    buyer_counts = aggregate(known_purchases, ITEM_KEYS, buyers="count(*)")
    markers = buyer_counts.orderBy(
        F.abs(2 * col("buyers") - n_clinics), *ITEM_KEYS
    ).take(_NUM_MARKERS)

    bit_exprs = [
        f"IF({CATEGORY} = {literal(marker[CATEGORY])} AND {SPECIES} = {literal(marker[SPECIES])}, {1 << i}, 0)"
        for i, marker in enumerate(markers)
    ]
    clinics = materialize(
        aggregate(
            known_purchases,
            [CLINIC_ID],
            kind=f"bit_or({' + '.join(['0', *bit_exprs])})",
            n_owned="count(*)",
        )
    )
    rankings = _rank_items(
        known_purchases.join(clinics, CLINIC_ID),
        clinics,
        [marker.buyers for marker in markers],
        n_clinics,
    )

    candidate_ranks = clinics.selectExpr(
        CLINIC_ID, "kind", f"explode(sequence(1, n_owned + {count})) AS place"
    )
    candidates = (
        candidate_ranks.join(rankings, ["kind", "place"])
        .join(purchases, SERIES_KEYS, "left")
        .filter("known IS NOT TRUE")
    )
    ranked = derive_columns(
        candidates, item_rank=f"row_number() {over([CLINIC_ID], ['place'])}"
    ).filter(f"item_rank <= {count}")
    return ranked.selectExpr(
        CLINIC_ID, "item_rank", *ITEM_KEYS, "score", "known IS NOT NULL AS adopted"
    )


def _rank_items(
    purchases: DataFrame,
    clinics: DataFrame,
    marker_buyer_counts: list[int],
    n_clinics: int,
) -> DataFrame:
    """Compute every item's ``score`` and rank (``place``) for each observed clinic segment (``kind``)."""

    def log_likelihood_ratio(bit: int, n_buyers: int) -> str:
        """Build the SQL for a marker's log-likelihood ratio, which is 0 for itself and for items with identical buyers."""
        pseudo_count = f"{_PRIOR_CLINICS * (n_buyers + 1) / (n_clinics + 2)}D"
        buyer_rate = f"(both_{bit} + {pseudo_count}) / (buyers + {_PRIOR_CLINICS})"
        non_buyer_rate = f"({n_buyers} - both_{bit} + {pseudo_count}) / ({n_clinics} - buyers + {_PRIOR_CLINICS})"
        return f"""CASE WHEN both_{bit} = buyers AND buyers = {n_buyers} THEN 0D
                        WHEN getbit(kind, {bit}) = 1 THEN ln(({buyer_rate}) / ({non_buyer_rate}))
                        ELSE ln((1 - {buyer_rate}) / (1 - {non_buyer_rate})) END"""

    cooccurrence_aggs = {
        f"both_{bit}": f"sum(getbit(kind, {bit}))"
        for bit in range(len(marker_buyer_counts))
    }
    items = materialize(
        aggregate(purchases, ITEM_KEYS, cooccurrence_aggs, buyers="count(*)")
    )
    segments = [row.kind for row in clinics.select("kind").distinct().collect()]
    marker_evidence = " + ".join(
        [
            "0",
            *(
                log_likelihood_ratio(bit, n_buyers)
                for bit, n_buyers in enumerate(marker_buyer_counts)
            ),
        ]
    )
    prior_log_odds = f"ln(buyers / ({n_clinics} - buyers + 1))"
    scored = items.selectExpr(
        "*", f"explode(CAST(array({literals(segments)}) AS array<int>)) AS kind"
    ).selectExpr(
        "kind",
        *ITEM_KEYS,
        f"round({prior_log_odds} + {_MARKER_WEIGHT}D * ({marker_evidence}), 12) AS score",
    )
    n_items = items.count()
    windows = choose_window_strategy_by_size(
        purchases.sparkSession, n_items * len(segments), largest_group=n_items
    )
    return materialize_lookup(
        windows.row_number(scored, "place", ["kind"], ["-score", *ITEM_KEYS])
    )
