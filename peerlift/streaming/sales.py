"""Streaming tables built from sales spine extracts, rows and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerlift.columns import (
    ITEM_KEYS,
    LOST_STATUSES,
    MEASURES,
    MONTH,
    SALES,
    SERIES_KEYS,
    STATUS,
)
from peerlift.functions import bitmaps
from peerlift.functions.frames import aggregate, derive_columns, union_all
from peerlift.functions.months import month_from_index, month_index
from peerlift.functions.numbers import MONEY_TYPE, ZERO_MONEY
from peerlift.maintenance.revisions import REVISION_KEY, winning_revisions
from peerlift.operators.windows import over
from peerlift.sources import spine_lines
from peerlift.sources.schemas import SALES_SPINE, SPINE_REVISIONS
from peerlift.sources.scratch import materialize, scratch_scope, store
from peerlift.sources.versioned import KeyedTable
from peerlift.streaming.live import (
    CLINIC_PARTITION_EXPR,
    MONTH_PARTITION_EXPR,
    Feed,
    LiveTable,
    RollupSink,
    add_to_totals,
    start_upsert_stream,
)

_ITEM_MONTH_KEYS = [MONTH, *ITEM_KEYS]
_ITEM_MONTH_SCHEMA = "invoice_month date, disease_category string, species string"
_LOST_BITMAPS = {status.lower().replace(" ", "_"): status for status in LOST_STATUSES}


def ingest_extracts(spark: SparkSession, feed: Feed, output_dir: str) -> LiveTable:
    """Append valid rows from incoming CSV extracts to a table and maintain control totals per item and month.

    Valid rows are written to ``sales_spine.parquet`` and malformed lines to ``quarantine.parquet``,
    both in ``output_dir`` and partitioned by batch ID.
    """
    schema = StructType.fromDDL(
        f"{_ITEM_MONTH_SCHEMA}, row_count bigint, sales {MONEY_TYPE}, volume {MONEY_TYPE}"
    )
    totals = KeyedTable(
        spark,
        f"{output_dir}/control_totals",
        _ITEM_MONTH_KEYS,
        schema,
        part=MONTH_PARTITION_EXPR,
    )

    def process_batch(parsed_df: DataFrame, batch_id: int) -> None:
        parsed_df.persist()
        try:
            valid_df = store(
                spine_lines.filter_well_formed(parsed_df),
                f"{output_dir}/sales_spine.parquet",
                f"batch={batch_id}",
            )
            store(
                spine_lines.filter_malformed(parsed_df),
                f"{output_dir}/quarantine.parquet",
                f"batch={batch_id}",
            )
        finally:
            parsed_df.unpersist()
        measure_exprs = [f"{m.source} AS {m}" for m in MEASURES]
        add_to_totals(
            totals,
            valid_df.selectExpr(*_ITEM_MONTH_KEYS, "1L AS row_count", *measure_exprs),
            valid_df,
            batch_id,
        )

    lines_df = spine_lines.stream_lines(feed.reader(spark), feed.folder)
    return start_upsert_stream(
        totals, spine_lines.parse_lines(lines_df), feed, process_batch
    )


def track_revised_item_sales(
    spark: SparkSession, feed: Feed, output_dir: str
) -> LiveTable:
    """Maintain sales per item and month from incoming revisions, using only each series' winning revision.

    The stream itself is stateless: each batch is deduplicated against the stored revisions for its months.
    """
    revisions_df = feed.parquet(spark, SPINE_REVISIONS).selectExpr(
        *REVISION_KEY,
        "extracted_at",
        "revision_id",
        *(f"coalesce({m.source}, {ZERO_MONEY}) AS {m}" for m in MEASURES),
    )

    def select_rollup_inputs(df: DataFrame) -> DataFrame:
        count_exprs = ["1L AS clinics", f"bigint({SALES} > 0) AS buying_clinics"]
        return df.selectExpr(
            *_ITEM_MONTH_KEYS,
            *count_exprs,
            "sales",
            "volume",
            "extracted_at AS last_extracted_at",
        )

    details = KeyedTable(
        spark,
        f"{output_dir}/winning_revisions",
        REVISION_KEY,
        revisions_df.schema,
        part=MONTH_PARTITION_EXPR,
    )
    totals = KeyedTable(
        spark,
        f"{output_dir}/item_sales",
        _ITEM_MONTH_KEYS,
        select_rollup_inputs(revisions_df).schema,
        part=MONTH_PARTITION_EXPR,
    )
    rollup_sink = RollupSink(
        details, totals, select_rollup_inputs, latest=["last_extracted_at"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            candidates_df = materialize(winning_revisions(batch_df))
            rollup_sink(
                winning_revisions(
                    union_all(
                        [
                            details.read(before=batch_id, keys=candidates_df),
                            candidates_df,
                        ]
                    )
                ),
                batch_id,
            )

    return start_upsert_stream(totals, revisions_df, feed, process_batch)


def watch_lost_series(spark: SparkSession, feed: Feed, output_dir: str) -> LiveTable:
    """Maintain a watch list of series whose latest month has a lost status, with the start of each loss streak.

    State is stored as a few month bitmaps per series, so a late-arriving row for any month can
    extend, shorten or end the streak.
    """
    month_mask = bitmaps.bit_mask(month_index(MONTH))
    pages_df = aggregate(
        derive_columns(
            feed.parquet(spark, SALES_SPINE),
            page=bitmaps.page_index(month_index(MONTH)),
        ),
        [*SERIES_KEYS, "page"],
        {
            name: bitmaps.bit_or_where_max(month_mask, STATUS, status)
            for name, status in _LOST_BITMAPS.items()
        },
        listed=bitmaps.bit_or_where(month_mask),
    )
    history = KeyedTable(
        spark,
        f"{output_dir}/status_history",
        [*SERIES_KEYS, "page"],
        pages_df.schema,
        part=CLINIC_PARTITION_EXPR,
    )
    watch_list = KeyedTable(
        spark,
        f"{output_dir}/lost_series",
        SERIES_KEYS,
        _get_current_loss_streaks(history.read(before=0)).schema,
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        updated_keys_df = history.merge(updates_df, batch_id).selectExpr(*SERIES_KEYS)
        watch_list.merge(
            _get_current_loss_streaks(history.read(keys=updated_keys_df)),
            batch_id,
            remove_if="lost_months = 0",
        )

    return start_upsert_stream(watch_list, pages_df, feed, process_batch)


def _get_current_loss_streaks(pages_df: DataFrame) -> DataFrame:
    """Summarize each series' current loss streak: its recorded months after the last non-lost month."""
    not_lost_mask = f"listed & ~({' | '.join(_LOST_BITMAPS)})"
    last_not_lost_expr = (
        f"max({bitmaps.highest_set_bit(not_lost_mask, 'page')}) {over(SERIES_KEYS)}"
    )
    pages_df = derive_columns(
        derive_columns(pages_df, last_break=last_not_lost_expr),
        spell=f"listed & ~{bitmaps.mask_below('last_break + 1', 'page')}",
    )
    latest_month_exprs = {
        name: f"max({bitmaps.highest_set_bit(name, 'page')})"
        for name in ("listed", *_LOST_BITMAPS)
    }
    status_cases = " ".join(
        f"WHEN {latest_month_exprs[name]} THEN '{status}'"
        for name, status in _LOST_BITMAPS.items()
    )
    return aggregate(
        pages_df,
        SERIES_KEYS,
        {
            "latest_month": month_from_index(latest_month_exprs["listed"]),
            STATUS: f"CASE {latest_month_exprs['listed']} {status_cases} END",
        },
        lost_since=month_from_index(f"min({bitmaps.lowest_set_bit('spell', 'page')})"),
        lost_months="sum(bit_count(spell))",
    )
