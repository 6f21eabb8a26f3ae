"""Feature engineering on the spine: full history per series and sparse baskets per clinic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from peerlift.columns import CLINIC_ID, ITEM_KEYS, MONTH, SALES, SERIES_KEYS, STATUS
from peerlift.functions.frames import aggregate, derive_columns
from peerlift.functions.months import months_between, months_before
from peerlift.functions.numbers import ZERO_MONEY
from peerlift.operators import series
from peerlift.operators.condensing import apply_aggregation
from peerlift.operators.windows import choose_window_strategy_by_size
from peerlift.sources.scratch import materialize, materialize_lookup


def series_history(spine: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """Return one row per series, with monthly arrays ordered from ``last_month`` back to ``first_month``.

    ``exact`` holds net sales (0 if missing), and ``recent`` the same values rounded to cents and floored at 0.
    ``statuses`` holds each month's maximum status, and ``listed`` flags the months that have at least one row.
    """
    keys = [*SERIES_KEYS, MONTH, STATUS]
    entry_expr = (
        f"struct({months_before(last_month)} AS back, sales, {STATUS} AS status)"
    )
    by_month_expr = f"transform(sequence(0, {max(months_between(first_month, last_month), 0)}), at -> filter(entries, e -> e.back = at))"
    total_expr = f"aggregate(month.sales, {ZERO_MONEY}, (total, sales) -> total + coalesce(sales, 0))"

    def sum_sales_by_key(df: DataFrame) -> DataFrame:
        return aggregate(df, keys, sales="sum(sales)")

    def collect_entries(df: DataFrame) -> DataFrame:
        return aggregate(df, SERIES_KEYS, entries=f"collect_list({entry_expr})")

    return (
        apply_aggregation(
            spine.selectExpr(*keys, f"{SALES.source} AS sales"),
            keys,
            sum_sales_by_key,
            collect_entries,
            only_shrinks=True,
        )
        .selectExpr(*SERIES_KEYS, f"{by_month_expr} AS months")
        .selectExpr(
            *SERIES_KEYS,
            f"transform(months, month -> {total_expr}) AS exact",
            "transform(months, month -> array_max(month.status)) AS statuses",
            "transform(months, month -> size(month) > 0) AS listed",
        )
        .withColumn(
            "recent",
            expr(
                "transform(exact, sales -> greatest(rint(double(sales) * 100) / 100, 0D))"
            ),
        )
    )


def with_feature_vector(df: DataFrame, features: Iterable[str]) -> DataFrame:
    """Add the ``features`` vector column expected by Spark ML estimators."""
    values = ", ".join(f"double({feature})" for feature in features)
    return df.withColumn("features", array_to_vector(expr(f"array({values})")))


def index_items(df: DataFrame) -> DataFrame:
    """Assign each distinct item a zero-based ``item_no``, ordered by the item keys."""
    items = materialize(derive_columns(df.select(*ITEM_KEYS).distinct(), catalogue="0"))
    windows = choose_window_strategy_by_size(df.sparkSession, items.count())
    numbered = windows.row_number(items, "place", ["catalogue"], ITEM_KEYS)
    return materialize_lookup(
        numbered.selectExpr(*ITEM_KEYS, "int(place - 1) AS item_no")
    )


def build_product_mixes(spine: DataFrame) -> DataFrame:
    """Return each buying clinic's trailing-year ``basket_sales``, item indices (``items``) and sales shares (``mix``).

    Amounts are scaled to whole millionths before dividing, so proportional baskets get exactly the same mix.
    """
    profile = series.build_series_profile(
        spine, series.trailing_year_agg(series.get_latest_month(spine))
    )
    purchases = materialize(
        profile.filter("trailing_sales > 0").selectExpr(
            CLINIC_ID, *ITEM_KEYS, "trailing_sales"
        )
    )
    baskets = aggregate(
        purchases.join(index_items(purchases), ITEM_KEYS),
        [CLINIC_ID],
        basket="sort_array(collect_list(struct(item_no, double(trailing_sales * 1000000) AS amount)))",
        basket_sales="sum(trailing_sales)",
    )
    shares_expr = (
        "transform(basket.amount, amount -> amount / double(basket_sales * 1000000))"
    )
    return baskets.selectExpr(
        CLINIC_ID, "basket_sales", "basket.item_no AS items", f"{shares_expr} AS mix"
    )
