"""Test the source data audits on a small dataset with hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from peerlift.columns import CLINIC_ID, CLINIC_NAME, MONTH, TERRITORY, TERRITORY_CODE
from peerlift.quality import queries
from tests.builders import AS_OF, ago, to_decimal, make_sale, write_tables


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("sources"),
        sales_spine=[
            *(
                make_sale(
                    1, 0, amount, f"Item {amount}", sales_usd_clinic=to_decimal(0)
                )
                for amount in (0.1, 0.2, -0.3)
            ),
            make_sale(2, 0, 5, sales_usd_clinic=to_decimal(12)),
            make_sale(
                2,
                0,
                7,
                status="New",
                tier="a",
                sales_usd_clinic=to_decimal("12.000001"),
            ),
            make_sale(3, 12, 9),
        ],
        action_summary=[
            {
                CLINIC_ID: 1,
                TERRITORY: "",
                "total_visits": 4,
                "last_visit": date(2026, 7, 31),
                "last_sample": AS_OF,
            },
            {CLINIC_ID: 2},
        ],
        clinic_directory=[
            {CLINIC_ID: 1, CLINIC_NAME: name, TERRITORY_CODE: "007"}
            for name in ("Vet", "Vet", None)
        ],
        field_activity=[
            {
                CLINIC_ID: clinic,
                MONTH: AS_OF,
                "num_visit_calls": to_decimal(2),
                "num_samples": to_decimal(1),
            }
            for clinic in (1, 3)
        ],
    )


EXPECTED = {
    queries.source_conflicts: [
        (1, "name", 2, True, "Vet", "Vet"),
        (2, "tier", 2, False, "A", "a"),
    ],
    queries.dropped_clinics: [
        (2, "no territory", 1, 12),
        (3, "no action summary", 1, 0),
    ],
    queries.spine_grain_audit: [
        (2, "Renal", "Feline", AS_OF, AS_OF, 2, 1, 1, 0),
        (3, "Renal", "Feline", ago(12), ago(12), 1, 0, 0, 12),
    ],
    queries.clinic_total_reconciliation: [
        (2, AS_OF, 2, 12, 12, Decimal("12.000001")),
        (3, ago(12), 1, 9, None, None),
    ],
    queries.action_record_mismatches: [(1, "visit", 2, AS_OF, 4, date(2026, 7, 31))],
}


@pytest.mark.parametrize("audit", EXPECTED)
def test_audit_reports_exactly_the_injected_errors(spark, sources, audit):
    assert sorted(audit(spark, sources).collect()) == EXPECTED[audit]
