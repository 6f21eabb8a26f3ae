from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal
from types import SimpleNamespace

import pytest

from peerlift.columns import CATEGORY, CLINIC_ID, MONTH, SALES, TIER
from peerlift.sources import files, scratch
from peerlift.sources.schemas import SALES_SPINE
from peerlift.sources.spine_lines import load_spine_extract
from tests.builders import column, table

HEADER = ",".join(SALES_SPINE.names).upper()


def make_spine_line(
    clinic="1", tier="A", month="2024-06-01", category="Renal", sales="1.5", streak="3"
):
    return f"{clinic},{tier},{month},{category},Cat,{sales},2,,,Active,,{streak}"


def test_strict_load_parses_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    valid_lines = [
        make_spine_line("1", sales="0.0000005"),
        make_spine_line(
            "2", sales="-0.0000015", tier='""', category='"Senior ""7+"", Pâté"'
        ),
        make_spine_line('"3"', tier="B ", category=f'"{"x," * 20_000}\x1f"', sales=""),
    ]
    # Synthetic lines, each deliberately corrupted in one way.
    invalid_lines = {
        HEADER: ("repeated header", None),
        make_spine_line(category='"open'): ("bad quoting", None),
        make_spine_line() + ",extra": ("field count", None),
        "1,A,2024-06-01": ("field count", None),
        make_spine_line(clinic=""): ("missing key", CLINIC_ID),
        make_spine_line(clinic="9" * 20): ("bad value", CLINIC_ID),
        make_spine_line(category='""'): ("missing key", CATEGORY),
        make_spine_line(month="2024-02-30"): ("bad value", MONTH),
        make_spine_line(month="2024-6-1"): ("bad value", MONTH),
        make_spine_line(sales="1e3"): ("bad value", SALES.source),
        make_spine_line(sales=" 1"): ("bad value", SALES.source),
        make_spine_line(sales="9" * 33): ("bad value", SALES.source),
        make_spine_line(streak="1.0"): ("bad value", SALES_SPINE.names[-1]),
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "\n".join([f"\ufeff{HEADER}", *invalid_lines, "", *valid_lines]),
        encoding="utf-8",
    )
    (tmp_path / "in" / "b.csv").write_text(
        f"{HEADER}\n{valid_lines[0]}\n", encoding="utf-8"
    )

    for _ in range(2):
        result = load_spine_extract(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert (result.loaded, result.rejected) == (4, len(invalid_lines))
    rejected = result.quarantine.sort("line_no").collect()
    assert [(row.line_text, (row.reason, row.bad_column)) for row in rejected] == list(
        invalid_lines.items()
    )
    assert [(row.file_path[-5:], row.line_no) for row in rejected] == [
        ("a.csv", 2 + i) for i in range(len(invalid_lines))
    ]
    reject_counts = spark.read.parquet(
        str(tmp_path / "out" / "rejects.parquet")
    ).select("reason", "rejected_lines")
    assert dict(reject_counts.collect()) == Counter(
        reason for reason, _ in invalid_lines.values()
    )
    assert column(result.rows, SALES.source, CLINIC_ID) == [Decimal("0.000001")] * 2 + [
        Decimal("-0.000002"),
        None,
    ]
    assert column(result.rows, TIER, CLINIC_ID) == ["A", "A", None, "B "]
    assert column(result.rows, CATEGORY, CLINIC_ID)[2:] == [
        'Senior "7+", Pâté',
        "x," * 20_000 + "\x1f",
    ]


def test_missing_extract_directory_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        load_spine_extract(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        inner_dir = scratch.create_scratch_folder(spark)
        assert files.exists(spark, inner_dir)
    assert not files.exists(spark, inner_dir) and outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(fake_spark)
