"""Key columns, statuses and measures shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

CLINIC_ID = "ship_to_account_number"
CLINIC_NAME = "ship_to_account_name"
TIER = "ship_to_customer_tier"
TERRITORY = "ship_to_sales_territory_description"
TERRITORY_CODE = "ship_to_sales_territory"
CATEGORY = "disease_category"
SPECIES = "species"
MONTH = "invoice_month"
STATUS = "scenario_disease_category"
CLINIC_STATUS = "scenario_clinic"
MONTHS_SINCE_ACTIVATION = "months_since_new_or_recover_scenario_clinic"

ITEM_KEYS = [CATEGORY, SPECIES]
SERIES_KEYS = [CLINIC_ID, *ITEM_KEYS]
PEER_GROUP_KEYS = ["tier_group", "cluster"]

# Series statuses, exactly as they appear in the source system.
BUYING_STATUSES = ("Active", "New", "Recover")
LOST_STATUSES = ("Lost", "Long term lost")
NEVER_BOUGHT = "Never happened"

# Maps each field action type to its count column in field_activity.
ACTION_COUNTS = {
    "visit": "num_visit_calls",
    "education": "num_educations",
    "sample": "num_samples",
    "tpr": "num_tprs",
}


@dataclass(frozen=True)
class Measure:
    """Sales in dollars or volume in pounds. Derived column names include the measure's name or its suffix."""

    name: str
    source: str
    suffix: str

    def __str__(self) -> str:
        return self.name


SALES = Measure("sales", "sales_usd_disease_category", "")
VOLUME = Measure("volume", "sales_volume_disease_category", "_volume")
MEASURES = (SALES, VOLUME)


def per_measure[T](build_columns: Callable[[Measure], dict[str, T]]) -> dict[str, T]:
    """Call ``build_columns`` for both sales and volume and merge the results."""
    return build_columns(SALES) | build_columns(VOLUME)
