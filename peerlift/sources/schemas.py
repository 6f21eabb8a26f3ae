"""Explicit schemas for the source tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_DATE = DateType()
_MONEY = DecimalType(38, 6)
_COUNT = DecimalType(18, 3)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALES_SPINE = _build_schema(
    ship_to_account_number=_LONG,
    ship_to_customer_tier=_TEXT,
    invoice_month=_DATE,
    disease_category=_TEXT,
    species=_TEXT,
    sales_usd_disease_category=_MONEY,
    sales_volume_disease_category=_MONEY,
    sales_usd_clinic=_MONEY,
    sales_volume_clinic=_MONEY,
    scenario_disease_category=_TEXT,
    scenario_clinic=_TEXT,
    months_since_new_or_recover_scenario_clinic=_INT,
)

FIELD_ACTIVITY = _build_schema(
    ship_to_account_number=_LONG,
    invoice_month=_DATE,
    num_visit_calls=_COUNT,
    num_educations=_COUNT,
    num_samples=_COUNT,
    num_tprs=_COUNT,
    sales_channel=_TEXT,
    channel_sales_usd=DecimalType(18, 2),
    channel_sales_lbs=DecimalType(18, 2),
    loaded_at=TimestampType(),
)

ACTION_SUMMARY = _build_schema(
    ship_to_account_number=_LONG,
    ship_to_sales_territory_description=_TEXT,
    total_visits=_LONG,
    total_educations=_LONG,
    total_samples=_LONG,
    total_tprs=_LONG,
    last_visit=_DATE,
    last_education=_DATE,
    last_sample=_DATE,
    last_tpr=_DATE,
)

CLINIC_DIRECTORY = _build_schema(
    ship_to_account_number=_LONG,
    ship_to_account_name=_TEXT,
    ship_to_sales_territory=_TEXT,
    ship_to_sales_district=_TEXT,
    ship_to_sales_region=_TEXT,
)

PRIOR_POOL = _build_schema(
    ship_to_account_number=_LONG,
    in_sample_pool_recently=_DOUBLE,
    in_education_pool_recently=_DOUBLE,
)

SPINE_REVISIONS = StructType(
    [*_build_schema(revision_id=_LONG, extracted_at=TimestampType()), *SALES_SPINE]
)

REPORT = _build_schema(
    clinic_id=_LONG,
    clinic_name=_TEXT,
    disease_category=_TEXT,
    species=_TEXT,
    scenario_clinic_disease_category=_TEXT,
    top_disease_category_in_clinic_flag=BooleanType(),
    clinic_tier=_TEXT,
    tier_group=_TEXT,
    clinic_cluster=_TEXT,
    opportunity_ranking_within_clinic=_LONG,
    opportunity_ranking_within_tm=_LONG,
    clinic_territory=_TEXT,
    clinic_sales_rep_or_tm=_TEXT,
    action_recommendation=_TEXT,
    has_sample=BooleanType(),
    reason=_TEXT,
    disease_category_share_pct=_DOUBLE,
    disease_category_education_flag=_INT,
    disease_category_sample_flag=_INT,
    disease_category_opportunity_classification=_TEXT,
    expected_sales_next_6_months=_DOUBLE,
    expected_volume_next_6_months=_DOUBLE,
    expected_sales_next_12_months=_DOUBLE,
    expected_volume_next_12_months=_DOUBLE,
    monthly_opportunity=_DOUBLE,
    monthly_opportunity_volume=_DOUBLE,
    clinic_total_monthly_opportunity=_DOUBLE,
    clinic_total_monthly_opportunity_volume=_DOUBLE,
    scheduled_month=_DATE,
)

# Reports processed by other tools may contain invalid values in these columns, so they are read as strings.
EXPORTED_AS_TEXT = ("monthly_opportunity", "monthly_opportunity_volume")
EXPORTED_REPORT = _build_schema(
    **{f.name: _TEXT if f.name in EXPORTED_AS_TEXT else f.dataType for f in REPORT}
)

TABLES = {
    "sales_spine": SALES_SPINE,
    "field_activity": FIELD_ACTIVITY,
    "action_summary": ACTION_SUMMARY,
    "clinic_directory": CLINIC_DIRECTORY,
    "prior_pool": PRIOR_POOL,
    "spine_revisions": SPINE_REVISIONS,
    "spine_csv_lines": _build_schema(file_name=_TEXT, line_no=_LONG, line_text=_TEXT),
    "report_exports": StructType([*EXPORTED_REPORT, StructField("run_label", _TEXT)]),
}

# Source tables required by the monthly run.
RUN_SOURCES = ("sales_spine", "field_activity", "action_summary", "clinic_directory")
