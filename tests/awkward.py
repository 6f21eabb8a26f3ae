"""Small synthetic test tables covering the edge cases their schemas allow.

They include nulls in nullable columns, duplicate and conflicting rows, ties, amounts that sum to zero, over
ten years of history with gaps, and skew: one account with a third of the rows and one dominant territory.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from peerlift.columns import (
    ACTION_COUNTS,
    CLINIC_ID,
    CLINIC_NAME,
    MONTH,
    TERRITORY,
    TERRITORY_CODE,
)
from tests.builders import ago, to_decimal, make_revision, make_sale, write_tables

CLINICS = [-7, 0, *range(5_000_000_001, 5_000_000_071)]
CHAIN = CLINICS[2]
ITEMS = [
    (category, species)
    for category in ("Renal", "renal", 'Joint, "7+"', "Vet's é")
    for species in ("Cat", "Dog")
]
STATUSES = (
    ["Active"] * 4
    + ["Lost"] * 3
    + ["New", "Recover", "Long term lost", "Never happened", "NEW", "Lost ", None]
)
AMOUNTS = [0, 0, 0, 0.1, 0.2, -0.3, 120, 120, 480.5, 999.123456, -60, None]
NAMES = [
    "Oak, LLC",
    '"Elm" Vet',
    "Two\nlines",
    "Ends in \\",
    " padded ",
    "動物病院",
    "",
    "#1",
    "a\r\nb",
    "a\rb",
    None,
]
EXPORTED_AMOUNTS = [
    "0",
    "0",
    "1.001",
    "1.004",
    "-0.004",
    " 17.5 ",
    "3e-14",
    "1.25E2",
    "n/a",
    "NaN",
    "Infinity",
    "1d",
    "",
    None,
]


def _generate_spine(rng: random.Random) -> Iterator[dict]:
    for clinic in CLINICS:
        tier = rng.choice(["A", "A", "B", "B", "C", "C", "C", "D", "B ", None])
        sales_multiplier = rng.choice([1, 1, 2, 3, 5])
        month_offsets = rng.choice(
            [range(26)] * 5
            + [range(3), range(11, 30), range(14, 40), [0, 1, *range(52, 78), 130, 190]]
        )
        for category, species in rng.sample(ITEMS, rng.randint(1, len(ITEMS))):
            amounts = rng.choice([AMOUNTS] * 6 + [[0], [None], [-60, 0]])
            status = rng.choice(STATUSES)
            for months_ago in month_offsets:
                for _ in range(
                    30 if clinic == CHAIN else rng.choice([0, 1, 1, 1, 1, 2])
                ):
                    status = rng.choice([status, status, rng.choice(STATUSES)])
                    sales = rng.choice(amounts)
                    yield make_sale(
                        clinic,
                        months_ago,
                        sales and to_decimal(sales) * sales_multiplier,
                        category,
                        status,
                        species=species,
                        volume=rng.choice(amounts),
                        tier=rng.choice([tier] * 300 + ["A", None]),
                        streak=(
                            None
                            if clinic % 5 == 0
                            else rng.choice([clinic % 17, clinic % 17, 0, None])
                        ),
                        scenario_clinic=rng.choice(STATUSES),
                        sales_usd_clinic=to_decimal(rng.choice([0, 0, 120, None])),
                    )


def _generate_activity(rng: random.Random) -> Iterator[dict]:
    for minute in range(900):
        counts = {
            count_col: to_decimal(rng.choice([0, 0, 1, 2.5, -1, None]))
            for count_col in ACTION_COUNTS.values()
        }
        yield counts | {
            CLINIC_ID: rng.choice(
                [CHAIN, rng.choice([None, 99, *CLINICS[:-5]]), rng.choice(CLINICS[:-5])]
            ),
            MONTH: rng.choice([None, *map(ago, range(12))]),
            "loaded_at": datetime(2026, 9, 1, tzinfo=UTC) + timedelta(minutes=minute),
        }


def _generate_actions(rng: random.Random) -> Iterator[dict]:
    day_offsets = [
        -20,
        0,
        13,
        14,
        25,
        26,
        38,
        39,
        50,
        51,
        203,
        204,
        305,
        306,
        359,
        450,
        600,
    ]
    dates = [None] * 12 + [
        date(2026, 9, 2) - timedelta(days=days_ago) for days_ago in day_offsets
    ]
    for clinic in [99, *CLINICS[:-3]]:
        row = {
            CLINIC_ID: clinic,
            TERRITORY: rng.choice(
                ["Desk"] * 12 + ["North", "North", "north ", "", None]
            ),
        }
        for action_type in ACTION_COUNTS:
            row |= {
                f"last_{action_type}": rng.choice(dates),
                f"total_{action_type}s": rng.choice([0, 3, None]),
            }
        yield row


def _generate_directory(rng: random.Random) -> Iterator[dict]:
    for _ in range(150):
        yield {
            CLINIC_ID: rng.choice(CLINICS),
            CLINIC_NAME: rng.choice(NAMES),
            TERRITORY_CODE: rng.choice(["007", "0100", None]),
            "ship_to_sales_district": rng.choice(["Vale", "Unassigned", None]),
            "ship_to_sales_region": rng.choice(["East", "West", None]),
        }


def _generate_prior_pool(rng: random.Random) -> Iterator[dict]:
    for _ in range(40):
        flags = {
            f"in_{pool_type}_pool_recently": rng.choice([0.0, 1.0, -0.5, None])
            for pool_type in ("sample", "education")
        }
        yield {CLINIC_ID: rng.choice([99, *CLINICS])} | flags


def _generate_revisions(rng: random.Random) -> Iterator[dict]:
    for revision_id in range(400):
        clinic, (category, species) = rng.choice(
            [CHAIN, 98, rng.choice(CLINICS)]
        ), rng.choice(ITEMS)
        row = make_sale(
            clinic,
            rng.choice([-1, -1, 0, 3, 11]),
            rng.choice(AMOUNTS),
            category,
            species=species,
            volume=1,
        )
        yield from [make_revision(revision_id, rng.randint(3, 6), row)] * rng.choice(
            [1, 1, 2]
        )


def _generate_exports(rng: random.Random) -> Iterator[dict]:
    for run_label in ("current", "baseline", "production"):
        for clinic in CLINICS:
            for category, species in ITEMS:
                for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                    yield {
                        "run_label": run_label,
                        "clinic_id": clinic,
                        "disease_category": category,
                        "species": species,
                        "scheduled_month": ago(rng.randint(0, 1)),
                        "clinic_name": rng.choice(NAMES),
                        "clinic_sales_rep_or_tm": rng.choice(
                            ["Desk", "Desk", "North", "", None]
                        ),
                        "action_recommendation": rng.choice(
                            ["FOLLOW-UP", "FOLLOW-UP", "follow-up", None]
                        ),
                        "has_sample": rng.choice([True, False, False, None]),
                        "disease_category_education_flag": rng.choice([0, 0, 1, None]),
                        "disease_category_share_pct": rng.choice(
                            [0.5, 0.5, -0.1, float("nan"), None]
                        ),
                        "opportunity_ranking_within_clinic": rng.choice(
                            [1, 2, 3, None]
                        ),
                        "monthly_opportunity": rng.choice(EXPORTED_AMOUNTS),
                        "monthly_opportunity_volume": rng.choice(EXPORTED_AMOUNTS),
                    }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        sales_spine=_generate_spine(rng),
        field_activity=_generate_activity(rng),
        action_summary=_generate_actions(rng),
        clinic_directory=_generate_directory(rng),
        prior_pool=_generate_prior_pool(rng),
        spine_revisions=_generate_revisions(rng),
        report_exports=_generate_exports(rng),
    )
