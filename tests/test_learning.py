"""Test the models against brute-force results, held-out months and injected effects."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from peerlift.columns import CLINIC_ID, ITEM_KEYS, MONTH, SALES, STATUS, TERRITORY
from peerlift.functions.frames import derive_columns
from peerlift.functions.literals import literal
from peerlift.learning import lapse_risk, lookalikes, new_items, queries, sales_forecast
from peerlift.session import MAX_TASK_ROWS_KEY
from peerlift.sources.tables import Sources
from tests.builders import (
    ago,
    column,
    make_df,
    to_decimal,
    make_sale,
    table,
    write_tables,
)
from tests.support import DuckDbReference, assert_same_rows, configured, data_dir

MODELS = [
    queries.lookalike_clinics,
    queries.mix_clusters,
    queries.lapse_risk_model,
    queries.next_month_sales_model,
    queries.new_item_recommender,
    queries.action_uplift_model,
]


@pytest.fixture(scope="module")
def spine(spark):
    return Sources.parquet(spark, data_dir("sf0.01")).spine


def perturb_last_months(spine, months):
    """Return the spine with sales and statuses altered in the last `months` months."""
    in_holdout = f"{MONTH} > {literal(ago(months))}"
    perturbed_sales = (
        f"IF({in_holdout}, pmod(hash({CLINIC_ID}, species), 3), {SALES.source})"
    )
    return derive_columns(
        spine,
        {SALES.source: perturbed_sales, STATUS: f"IF({in_holdout}, 'Lost', {STATUS})"},
    )


def compute_expected_mixes(reference):
    totals = (
        reference.result("trailing_totals")
        .to_pandas()
        .astype({"sales": float})
        .query("sales > 0")
    )
    baskets = totals.pivot_table("sales", CLINIC_ID, ITEM_KEYS, fill_value=0.0)
    return baskets.div(baskets.sum(axis=1), axis=0)


def lookalike_recall(neighbors, mixes):
    unit_vectors = mixes.to_numpy() / np.linalg.norm(mixes, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -1)
    clinic_idx = mixes.index.get_indexer(neighbors[CLINIC_ID])
    peer_idx = mixes.index.get_indexer(neighbors[lookalikes.PEER_ID])
    assert neighbors["similarity"].to_numpy() == pytest.approx(
        similarities[clinic_idx, peer_idx], abs=1e-9
    )
    assert not neighbors.duplicated([CLINIC_ID, lookalikes.PEER_ID]).any()
    ranked = neighbors.sort_values(
        [CLINIC_ID, "similarity", lookalikes.PEER_ID], ascending=[True, False, True]
    )
    assert list(ranked["peer_rank"]) == [1, 2, 3, 4, 5] * len(mixes)
    return (
        neighbors["similarity"] >= np.sort(similarities)[clinic_idx, -5] - 1e-6
    ).mean()


def test_lookalikes_are_exact_within_one_block(spark, awkward, awkward_sql):
    assert (
        lookalike_recall(
            queries.lookalike_clinics(spark, awkward).toPandas(),
            compute_expected_mixes(awkward_sql),
        )
        == 1
    )


def test_lookalike_recall_across_blocks_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(3).dirichlet(np.full(20, 0.3), 1500)
    vectors[:500] = vectors[0]
    mixes = make_df(
        spark,
        mix=vectors.tolist(),
        items=[list(range(20))],
        **{CLINIC_ID: list(range(1500))},
    )
    neighbors = lookalikes.find_lookalike_clinics(mixes, block_size=64)
    assert lookalike_recall(neighbors.toPandas(), pd.DataFrame(vectors)) >= 0.95
    with configured(spark, {MAX_TASK_ROWS_KEY: "1000"}):
        assert_same_rows(
            lookalikes.find_lookalike_clinics(mixes.repartition(5), block_size=64),
            neighbors,
        )


def test_mix_clusters_converge(spark):
    mixes = compute_expected_mixes(DuckDbReference(data_dir("sf0.01")))
    actual = (
        queries.mix_clusters(spark, data_dir("sf0.01"))
        .toPandas()
        .set_index(CLINIC_ID)
        .sort_index()
    )
    centroids = mixes.groupby(actual["mix_cluster"]).mean()
    distances = ((mixes.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(actual.index) == list(mixes.index) and list(centroids.index) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert actual["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(actual)), actual["mix_cluster"]]
    )
    assert (actual["distance"] <= distances.min(axis=1) + 1e-9).mean() >= 0.98


@pytest.mark.parametrize("mixes", [1, 3, 5])
def test_identical_mixes_share_a_cluster_regardless_of_clinic_size(
    spark, tmp_path, mixes
):
    rows = [make_sale(c, 0, to_decimal("0.7") * c, "Joint") for c in range(1, 40)] + [
        make_sale(99, 0, -5)
    ]
    rows += [
        make_sale(c, 0, to_decimal("0.1") * c * min(c, mixes)) for c in range(1, 40)
    ]
    clusters = column(
        queries.mix_clusters(spark, write_tables(tmp_path, sales_spine=rows)),
        "mix_cluster",
        CLINIC_ID,
    )
    assert sorted(clusters[:mixes]) == list(range(mixes))
    assert clusters[mixes:] == [clusters[mixes - 1]] * (39 - mixes)


def test_lapse_risk_beats_low_sales_baseline_without_leakage(spine):
    def compute_auc(scores):
        num_lapsed = scored["lapsed"].sum()
        return (
            (scores.rank()[scored["lapsed"]].sum() - num_lapsed * (num_lapsed + 1) / 2)
            / num_lapsed
            / (len(scored) - num_lapsed)
        )

    risks = lapse_risk.lapse_risk(spine)
    scored = risks.toPandas()
    assert scored["risk"].between(0, 1).all()
    assert compute_auc(scored["risk"]) > compute_auc(
        -scored["cutoff_sales"].astype(float)
    )
    assert_same_rows(
        lapse_risk.lapse_risk(perturb_last_months(spine, 6)).drop("lapsed"),
        risks.drop("lapsed"),
    )


def test_forecast_beats_prior_year_baseline_without_leakage(spine):
    forecast = sales_forecast.next_month_sales(spine)
    errors = forecast.selectExpr(
        *(
            f"avg(abs({c} - actual_sales))"
            for c in ("predicted_sales", "prior_year_sales")
        )
    )
    model_mae, baseline_mae = errors.first()
    assert model_mae < 0.8 * float(baseline_mae)
    assert all(prediction >= 0 for prediction in column(forecast, "predicted_sales"))
    perturbed = sales_forecast.next_month_sales(perturb_last_months(spine, 1))
    assert_same_rows(perturbed.drop("actual_sales"), forecast.drop("actual_sales"))


def test_recommender_excludes_purchased_items_and_beats_random_baseline(spine):
    first_purchases = (
        spine.where(f"{SALES.source} > 0")
        .toPandas()
        .groupby([CLINIC_ID, *ITEM_KEYS])[MONTH]
        .min()
    )
    purchased = first_purchases[first_purchases <= ago(6)]
    adopted = first_purchases[first_purchases > ago(6)]
    candidate_counts = (
        len(purchased.groupby(ITEM_KEYS)) - purchased.groupby(CLINIC_ID).size()
    )
    random_baseline = (
        adopted.groupby(CLINIC_ID).size()
        * candidate_counts.clip(upper=3)
        / candidate_counts
    ).sum()

    recommended = new_items.recommend_new_items(spine)
    actual = recommended.toPandas().set_index([CLINIC_ID, *ITEM_KEYS])
    assert (
        len(actual) == candidate_counts.clip(upper=3).sum()
        and not actual.index.isin(purchased.index).any()
    )
    assert (actual["adopted"] == actual.index.isin(adopted.index)).all()
    assert actual["adopted"].sum() > 2 * random_baseline
    perturbed = new_items.recommend_new_items(perturb_last_months(spine, 6))
    assert_same_rows(perturbed.drop("adopted"), recommended.drop("adopted"))


@pytest.mark.parametrize(
    ("model", "months", "outcome"),
    [
        (lapse_risk.lapse_risk, 6, "lapsed"),
        (sales_forecast.next_month_sales, 1, "actual_sales"),
        (new_items.recommend_new_items, 6, "adopted"),
    ],
)
def test_scoring_without_holdout_matches_backtest_at_same_cutoff(
    spine, model, months, outcome
):
    predictions = model(spine.where(f"{MONTH} <= {literal(ago(months))}"), hold_out=0)
    assert_same_rows(predictions.drop(outcome), model(spine).drop(outcome))


def test_basket_models_scale_to_thousands_of_items(spark, tmp_path):
    rows = [make_sale(clinic, 8, 100, f"staple {clinic % 5}") for clinic in range(100)]
    rows += [make_sale(item % 100, 8, 1, f"rarity {item}") for item in range(5000)]
    input_dir = write_tables(tmp_path, sales_spine=[*rows, make_sale(0, 0, 0)])

    assert (
        lookalike_recall(
            queries.lookalike_clinics(spark, input_dir).toPandas(),
            compute_expected_mixes(DuckDbReference(input_dir)),
        )
        == 1
    )
    clusters = column(queries.mix_clusters(spark, input_dir), "mix_cluster", CLINIC_ID)
    assert sorted(clusters[:5]) == [0, 1, 2, 3, 4] and clusters == clusters[:5] * 20
    recommended = {
        (row[CLINIC_ID], row[ITEM_KEYS[0]])
        for row in queries.new_item_recommender(spark, input_dir).collect()
    }
    assert len(recommended) == 300 and not recommended & {
        (row[CLINIC_ID], row[ITEM_KEYS[0]]) for row in rows
    }


def test_lapse_risk_trains_on_twelve_month_spine(spine):
    scored = lapse_risk.lapse_risk(
        spine.where(f"{MONTH} > {literal(ago(12))}")
    ).toPandas()
    assert (
        scored["risk"][scored["lapsed"]].mean()
        > 2 * scored["risk"][~scored["lapsed"]].mean()
    )
    assert scored["risk"][scored["cutoff_sales"] == 0].nunique() > 10


def test_training_data_includes_oldest_months(spark):
    def make_spine(early_status, early_sales):
        steady_rows = [
            make_sale(clinic, age, 10) for clinic in range(3) for age in range(40)
        ]
        early_rows = [make_sale(clinic, 39, 900) for clinic in range(10, 40)]
        outcome_rows = [
            make_sale(clinic, age, early_sales, status=early_status)
            for clinic in range(10, 40)
            for age in (38, 33)
        ]
        return table(spark, "sales_spine", steady_rows + early_rows + outcome_rows)

    all_active_risks = column(lapse_risk.lapse_risk(make_spine("Active", 900)), "risk")
    assert all_active_risks == [pytest.approx(1 / (3 * 28 + 30 * 3 + 2))] * 3
    assert all_active_risks != column(
        lapse_risk.lapse_risk(make_spine("Lost", 0)), "risk"
    )
    assert (
        column(
            sales_forecast.next_month_sales(make_spine("Lost", 0)), "predicted_sales"
        )
        == [0] * 3
    )


def estimate_injected_uplift(spark, base_dir, effect_at_size, noise=0.03):
    """Run the uplift model on synthetic data with a known education effect.

    Larger clinics are more likely to receive education. Samples have no effect, and
    odd-numbered clinics have just received one.
    """
    rng = np.random.default_rng(4)
    sales = []
    activity = []
    effects = []
    for clinic in range(400):
        size = rng.uniform(500, 5000)
        education_age = rng.integers(3, 18) if rng.random() < size / 5000 else -9
        activity += [
            {
                CLINIC_ID: clinic,
                MONTH: ago(int(education_age)),
                "num_educations": to_decimal(1),
            }
        ]
        activity += [
            {
                CLINIC_ID: clinic,
                MONTH: ago(int(rng.integers(3, 18))),
                "num_samples": to_decimal(1),
            }
        ]
        effects.append(effect_at_size(size))
        lifts = [
            1 + effects[-1] if education_age - 3 <= age < education_age else 1
            for age in range(24)
        ]
        sales += [
            make_sale(clinic, age, round(size * lift * rng.normal(1, noise)))
            for age, lift in enumerate(lifts)
        ]
    actions = [
        {CLINIC_ID: c, TERRITORY: "North", "last_sample": ago(0) if c % 2 else None}
        for c in range(400)
    ]
    input_dir = write_tables(
        base_dir, sales_spine=sales, field_activity=activity, action_summary=actions
    )
    estimates = queries.action_uplift_model(spark, input_dir).toPandas()
    return estimates.assign(planted=np.array(effects)[estimates[CLINIC_ID]])


def test_uplift_recovers_injected_effect_despite_selection_bias(spark, tmp_path):
    estimates = estimate_injected_uplift(spark, tmp_path, lambda size: 0.3)
    by_action = estimates.groupby("action_kind")
    assert by_action["uplift_pct"].mean().to_dict() == pytest.approx(
        {"education": 30, "sample": 0}, abs=3
    )
    assert (
        by_action["is_selected"].sum()["education"] == 68
        and by_action["is_selected"].sum()["sample"] <= 14
    )
    assert estimates["uplift_se_pct"].between(0.1, 3).all()
    assert (
        estimates["is_eligible"]
        == ((estimates["action_kind"] == "education") | (estimates[CLINIC_ID] % 2 == 0))
    ).all()
    assert estimates["is_eligible"][estimates["is_selected"]].all()


def test_uplift_ranks_clinics_with_heterogeneous_effects(spark, tmp_path):
    estimates = estimate_injected_uplift(
        spark, tmp_path, lambda size: 0.4 * np.log(3500 / size)
    ).query("action_kind == 'education'")
    assert estimates["uplift_pct"].rank().corr(estimates["planted"].rank()) > 0.9
    assert (
        estimates["is_selected"].sum() == 68
        and estimates["planted"][estimates["is_selected"]].min() > 0.1
    )


def test_uplift_has_few_false_positives_when_actions_have_no_effect(spark, tmp_path):
    assert (
        estimate_injected_uplift(spark, tmp_path, lambda size: 0, noise=0.2)[
            "is_selected"
        ].sum()
        <= 4
    )


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_edge_cases_short_history_and_empty_tables(
    spark, awkward, tmp_path, model
):
    short_history_dir = write_tables(
        tmp_path / "young",
        sales_spine=[
            make_sale(1, 0, 5),
            make_sale(1, 6, 5),
            make_sale(2, 6, 1, "Joint"),
        ],
    )
    for input_dir in (awkward, short_history_dir):
        result = model(spark, input_dir).toPandas()
        assert result.notna().all(axis=None) and np.isfinite(
            result.select_dtypes(float)
        ).all(axis=None)
    assert model(spark, write_tables(tmp_path / "empty")).isEmpty()
