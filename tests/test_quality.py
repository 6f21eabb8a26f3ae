from __future__ import annotations

import pytest
from peerlift.functions.frames import derive_columns
from peerlift.quality import layouts, profiles, queries, validation
from tests.builders import column, make_export_row, table
from tests.support import data_dir


def exports(spark, rows):
    return table(spark, "report_exports", rows)


def test_label_percentages_round_half_to_even(spark):
    rows = [
        make_export_row(
            i, action_recommendation="A" if i < 1 else "B" if i < 4 else "C"
        )
        for i in range(2000)
    ]
    assert column(profiles.label_mix(exports(spark, rows)), "current_pct", "label") == [
        0.0,
        0.2,
        99.8,
    ]


def test_grain_violations_flag_only_invalid_ranks_or_row_counts(spark):
    ranks = {1: [1, 2], 2: [1, 1], 3: [1, 3], 4: [1, None], 5: [1]}
    rows = [
        make_export_row(c, category=str(i), **{profiles.RANK: r})
        for c in ranks
        for i, r in enumerate(ranks[c])
    ]
    violations = profiles.find_grain_violations(exports(spark, rows), expected_rows=2)
    assert dict(violations.select("clinic_id", "ranks_complete").collect()) == {
        2: False,
        3: False,
        4: False,
        5: True,
    }


@pytest.mark.parametrize(
    ("change", "failing"),
    [
        ({"monthly_opportunity": "'11'"}, []),
        ({"has_sample": "clinic_id < 15"}, ["sample_cap"]),
        ({"monthly_opportunity": "'1e16'"}, ["opp_mean"]),
        ({"action_recommendation": "'FOLLOW-UP'"}, ["largest vanished label"]),
    ],
)
def test_drift_evaluation_reports_failed_checks(spark, change, failing):
    production = derive_columns(
        exports(spark, [make_export_row(clinic) for clinic in range(100)]),
        dict.fromkeys(
            profiles.LABEL_COLUMNS, "IF(clinic_id < 5, 'EDUCATION', 'FOLLOW-UP')"
        ),
        has_sample="clinic_id < 14",
        monthly_opportunity="'10'",
        clinic_sales_rep_or_tm="'North'",
        opportunity_ranking_within_clinic="1",
    )
    runs = profiles.union_runs(
        current=derive_columns(production, change), production=production
    )
    checks = validation.evaluate_drift(
        validation.summarize_runs(runs, 14), profiles.label_mix(runs), 14
    ).collect()
    assert [check.check_name for check in checks if not check.passed] == failing
    assert {check.trusted for check in checks} == {not failing}


def test_drift_verdict_matches_cap_audit_on_sample_data(spark):
    checks = {
        row.check_name: row
        for row in queries.production_drift_verdict(spark, data_dir("sf0.01")).collect()
    }
    over_cap = queries.cap_audit(spark, data_dir("sf0.01")).filter(
        "run_label = 'current' AND over_cap"
    )
    assert checks["sample_cap"].passed == over_cap.isEmpty()
    assert checks["sample_cap"].trusted == all(
        check.passed for check in checks.values()
    )


def test_compare_shape_handles_arbitrary_csv_files(spark, tmp_path):
    (tmp_path / "ours").write_text(' A,b.c,D\n1,"x\ny",\n"",n/a,\n')
    (tmp_path / "theirs").write_text("d,A\n1,2\n")
    comparison = layouts.compare_shape(
        spark, str(tmp_path / "ours"), str(tmp_path / "theirs")
    ).sort("header")
    expected = [
        ("A", "both", 1, 1),
        ("D", "current", 0, None),
        ("b.c", "current", 2, None),
        ("d", "production", None, 1),
    ]
    assert comparison.collect() == [(*row, 2, 1, 3, 2, False) for row in expected]


def test_clinic_in_two_territories_counts_once_per_run_and_towards_both_caps(
    spark, capsys
):
    def make_row(clinic, rep, category, share, rank):
        values = {
            profiles.REP: rep,
            profiles.RANK: rank,
            "disease_category_share_pct": share,
            "has_sample": True,
        }
        return make_export_row(clinic, category=category, **values)

    rows = [
        make_row(1, "North", "a", 0.1, 1),
        make_row(1, "North", "b", 0.5, 2),
        make_row(1, "South", "a", 0.9, 3),
    ]
    profile = profiles.profile_runs(
        exports(
            spark,
            [*rows, make_row(2, "South", "a", 0.2, 1), make_row(2, None, "b", 0.8, 2)],
        )
    )
    profile.explain()
    assert capsys.readouterr().out.count("Scan") == 1
    expected = {
        "row_count": 5,
        "clinics": 2,
        "territories": 2,
        "min_rows_per_clinic": 2,
        "max_rows_per_clinic": 3,
        "max_sampled_clinics": 2,
        "top_seller_pct": 50.0,
    }
    assert [record.asDict() for record in profile.select(*expected).collect()] == [
        expected
    ]
