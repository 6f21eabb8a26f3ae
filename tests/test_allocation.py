from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

import pytest

from peerlift import plain_sql
from peerlift.columns import CATEGORY, CLINIC_ID, SPECIES, STATUS, TERRITORY
from peerlift.functions.frames import derive_columns
from peerlift.functions.months import add_months
from peerlift.operators import allocation, scoring
from peerlift.operators.windows import NativeWindows
from peerlift.plans import field_queries
from peerlift.settings import DEFAULT_SETTINGS
from tests.builders import ago, column, make_df, to_decimal, read_rows
from tests.support import DuckDbReference, assert_same_rows, records


def patch_reference_sql(input_dir, **replacements):
    """Return a DuckDB reference with one substring replaced in each of the named SQL statements."""
    statements = plain_sql.load()
    for name, (old, new) in replacements.items():
        assert old in statements[name]
        statements[name] = statements[name].replace(old, new)
    return DuckDbReference(input_dir, statements)


def test_overdue_bonus(spark):
    series = make_df(
        spark, days_since_education=[359, 365, 450, 600], **{TERRITORY: ["North"]}
    )
    series = derive_columns(
        series,
        education_freq_months="12",
        base_score="50D",
        opp_next_month="8D",
        expected_6m="300D",
    )
    scored = scoring.add_education_score(series, DEFAULT_SETTINGS, NativeWindows())
    assert column(scored, "anxiety_bonus", "days_since_education") == pytest.approx(
        [0, 5 / 9, 10, 20]
    )
    assert column(scored, "edu_score", "days_since_education")[::3] == pytest.approx(
        [500 / 7, 100]
    )


@pytest.mark.parametrize(("clinics", "quota"), [(1, 1), (6, 2), (300, 51)])
def test_education_quota_is_rounded_up_exactly(spark, clinics, quota):
    keys = {
        CLINIC_ID: list(range(clinics)),
        CATEGORY: ["Renal"],
        SPECIES: ["Cat"],
        TERRITORY: ["North"],
    }
    allocated_df = allocation.allocate_education(
        make_df(spark, edu_score=[50.0], **keys), DEFAULT_SETTINGS, NativeWindows()
    )
    assert column(
        allocated_df.filter("is_education_selected"), CLINIC_ID, CLINIC_ID
    ) == list(range(quota))


def test_eligibility_starts_on_threshold_day(spark):
    clinics = derive_columns(
        make_df(
            spark,
            days_since_visit=[13, 14, 25, 26],
            days_since_sample=[203, 204, -5, 365],
        ),
        visit_freq_days="30",
        sample_freq_months="8",
        clinic_total_opportunity="60D",
    )
    flags = allocation.add_action_eligibility(
        allocation.with_prior_pool(clinics, None), DEFAULT_SETTINGS
    ).sort("days_since_visit")
    assert column(flags, "just_visited_flag") == [1, 0, 0, 0]
    assert column(flags, "visit_eligible") == [0, 0, 0, 1]
    assert column(flags, "sample_score") == [None, 10, None, 10]


def test_sample_allocation_ignores_float_noise_and_breaks_ties_by_lowest_clinic_id(
    spark,
):
    totals = [clinic * 1e-9 for clinic in range(16)]
    keys = {CLINIC_ID: list(range(16)), TERRITORY: ["North"]}
    clinics = make_df(
        spark, clinic_total_opportunity=totals, sample_eligible=[1], **keys
    )
    allocated_df = allocation.allocate_samples(
        clinics, DEFAULT_SETTINGS, NativeWindows()
    ).filter("has_sample")
    assert column(allocated_df, CLINIC_ID, CLINIC_ID) == list(range(14))


def test_classification_uses_exact_share_thresholds_and_has_twenty_labels(spark):
    cases = [
        (to_decimal(sales), opportunity, status, education, sample)
        for opportunity in (5.0, 0.0)
        for status in ("ACTIVE", None)
        for education in (0, 1)
        for sample in (0, 1)
        for sales in ("0.351", "0.35", "0.07", "0.007", "0.0069")
    ]
    names = [
        "trailing_sales",
        "opp_next_month",
        STATUS,
        "dc_edu_flag",
        "dc_sample_flag",
    ]
    columns = {name: [case[i] for case in cases] for i, name in enumerate(names)}
    actions = make_df(
        spark,
        id=list(range(len(cases))),
        clinic_trailing_sales=[to_decimal("0.7")],
        **columns,
    )
    labels = column(
        allocation.classify_opportunity(actions, DEFAULT_SETTINGS),
        "dc_opportunity_classification",
        "id",
    )
    assert labels[:5] == [
        "Maintain — Dominant Category",
        "Talk - Growth Opportunity — Established Category",
        "Talk - Growth Opportunity — Emerging Category",
        "Talk - Growth Opportunity — Emerging Category",
        "Talk - Low Penetration Opportunity",
    ]
    assert len(set(labels)) == 20


def test_next_month_recommendations_score_the_first_forecast_month(spark, awkward):
    expected = patch_reference_sql(awkward, scored_month=("max(", "min(")).result(
        "monthly_recommendations"
    )
    actual = field_queries.next_month_recommendations(spark, awkward)
    assert_same_rows(actual, expected.select(actual.columns))


@pytest.mark.parametrize("cap", [14, 2])
def test_sample_rotation_matches_month_by_month_simulation(
    spark, awkward, awkward_sql, cap
):
    opportunity = defaultdict(float)
    for row in records(awkward_sql.result("forecast_opportunity")):
        opportunity[row[CLINIC_ID], row["forecast_month"]] += row[
            "final_monthly_opportunity"
        ]
    cooldown_days = {
        r[CLINIC_ID]: 204 if r["tier_group"] in ("A", "B") else 306
        for r in records(awkward_sql.result("contact_policy"))
    }
    clinics = [
        row
        for row in read_rows(awkward, "action_summary")
        if row[CLINIC_ID] in cooldown_days and row[TERRITORY] is not None
    ]

    expected = []
    for round_no in range(1, 13):
        plan_date = add_months(DEFAULT_SETTINGS.run_month, round_no - 1).replace(day=2)
        samples_by_territory = defaultdict(int)
        for clinic in sorted(
            clinics,
            key=lambda c: (
                -round(opportunity[c[CLINIC_ID], ago(-round_no)], 6),
                c[CLINIC_ID],
            ),
        ):
            days_since_sample = (
                (plan_date - clinic["last_sample"]).days
                if clinic["last_sample"]
                else 365
            )
            if (
                days_since_sample >= cooldown_days[clinic[CLINIC_ID]]
                and samples_by_territory[clinic[TERRITORY]] < cap
            ):
                samples_by_territory[clinic[TERRITORY]] += 1
                clinic["last_sample"] = plan_date
                expected.append(
                    {
                        "round_no": round_no,
                        "plan_date": plan_date,
                        CLINIC_ID: clinic[CLINIC_ID],
                        TERRITORY: clinic[TERRITORY],
                        "month_opportunity": opportunity[
                            clinic[CLINIC_ID], ago(-round_no)
                        ],
                        "sample_rank": samples_by_territory[clinic[TERRITORY]],
                    }
                )
    assert_same_rows(
        field_queries.sample_rotation_plan(
            spark, awkward, replace(DEFAULT_SETTINGS, sample_cap=cap)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "rule", [{"scored_month": 13}, {"sample_cap": -1}, {"peer_season_weight": 1.5}]
)
def test_rejects_invalid_settings(rule):
    with pytest.raises(ValueError, match=next(iter(rule))):
        replace(DEFAULT_SETTINGS, **rule)
