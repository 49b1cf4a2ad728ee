from __future__ import annotations

import csv

import pytest
from costloom.sources import csv_files
from costloom.sources.csv_files import read_csv, read_lines
from costloom.sources.inputs import SERVICE_LINES
from costloom.sources.outputs import ACTIVITY_VOLUMES
from tests.support import collect_sorted, write_text

BUDGET_HEADER = (
    "source_system,source_row_id,company_code,business_unit,object_account,subsidiary,period_id,"
    "amount_source,source_currency"
)
ACTIVITY_HEADER = (
    "source_system,source_row_id,service_code,period_id,volume_units,unit_name"
)


def write_upload(path, *lines: str, encoding: str = "utf-8") -> str:
    return write_text(path, "\n".join(lines) + "\n", encoding)


def test_read_lines_preserves_special_characters_and_long_values(spark, tmp_path):
    values = [
        'say "hi", twice',
        "two\nlines",
        " padded\t",
        "back\\slash\\",
        "#hash",
        "倉庫 é",
        "x" * 20_000,
    ]
    with open(tmp_path / "my notes.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [["un,used", " Note "], *(["-", value] for value in values)]
        )
    write_text(tmp_path / "empty.csv", "")
    lines_df = read_lines(spark, str(tmp_path), {"note": (), "absent": ()})
    expected = [(line_no, value, None) for line_no, value in enumerate(values, 1)]
    assert collect_sorted(lines_df, "line_no", "note", "absent") == expected


@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_csv_flags_extra_values_in_files_with_different_column_counts(
    spark, tmp_path, line_breaks
):
    write_upload(
        tmp_path / "wide.csv",
        "id,note,amount",
        "1,a,1,250.75",
        '2,"b,c","1,250"',
        "3,,4,,",
        "4,,4,,x",
        "5",
        '6,"a,b,c,d"',
    )
    write_upload(tmp_path / "narrow.csv", "id,amount", "7,1,250.75", "8,1", "9,1,2,3")
    df = read_csv(spark, str(tmp_path), {"id": ()}, line_breaks=line_breaks)
    assert collect_sorted(df.filter("has_surplus_cells"), "id") == [
        ("1",),
        ("4",),
        ("7",),
        ("9",),
    ]
    assert len(collect_sorted(df, "id")) == 9


def test_large_file_uses_own_header_and_splits_into_partitions(
    spark, tmp_path, monkeypatch, set_option
):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 1000)
    set_option("spark.sql.files.maxPartitionBytes", "4000")
    write_upload(
        tmp_path / "large [1] é.csv",
        "note,id",
        *(f"é,{row_id}" for row_id in range(2000)),
        encoding="latin-1",
    )
    write_upload(tmp_path / "small.csv", "id,note", "2000,é", encoding="latin-1")
    df = read_csv(
        spark,
        str(tmp_path),
        {"id": (), "note": ()},
        ["id"],
        "ISO-8859-1",
        line_breaks=False,
    )
    assert collect_sorted(df, "int(id)", "note") == [
        (row_id, "é") for row_id in range(2001)
    ]
    assert df.rdd.getNumPartitions() > 2
