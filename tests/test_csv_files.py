import csv
import io
import random
from datetime import datetime

import pytest

from tallyhouse.sources.csv_files import (
    read_csv_declared,
    read_csv_inferred,
    read_csv_text,
)
from tests.support import get_scan_row_counts, sort_rows, collect_sorted_rows


def format_csv(records, **writer_options):
    buffer = io.StringIO()
    csv.writer(buffer, **writer_options).writerows(records)
    return buffer.getvalue()


@pytest.fixture
def file(tmp_path):
    def write(text, name="table.csv"):
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write


@pytest.mark.parametrize(
    "special",
    ["", "\r\n", "\r", "\0", "\N{BYTE ORDER MARK}"],
    ids=["none", "line breaks", "CR", "NUL", "BOM"],
)
@pytest.mark.parametrize(
    "prefix, style",
    [
        ("", {"lineterminator": "\n"}),
        ("\N{BYTE ORDER MARK}", {"lineterminator": "\r\n", "quoting": csv.QUOTE_ALL}),
    ],
    ids=["plain", "decorated"],
)
def test_preserves_values_across_input_splits(
    spark, settings, file, special, prefix, style
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng = random.Random(3)
    # Synthetic text with many characters that CSV parsers commonly mishandle.
    alphabet = 'ab ,""\\\t#é\N{LINE SEPARATOR}\N{PACKAGE}' + special
    rows = [
        ["".join(rng.choices(alphabet, k=rng.choice([0, 1, 2, 3, 9]))) for _ in "abc"]
        for _ in range(1500)
    ]
    rows[700:700] = [["a", "b", "c"], ["longer than a block", f"x{special}" * 2500, ""]]

    loaded = read_csv_text(
        spark, file(prefix + format_csv([["a", "b", "c"], *rows], **style))
    )

    assert loaded.rows.columns == ["a", "b", "c"]
    assert loaded.record_count == len(rows)
    assert collect_sorted_rows(loaded.rows) == sort_rows(
        [value or None for value in row] for row in rows
    )


@pytest.mark.parametrize("value", ["plain", "two\nlines"])
def test_skips_and_validates_header_of_each_part_file(spark, tmp_path, file, value):
    file(format_csv([["a", "b"], ["1", value]]), "first.csv")
    file("a,b\n2,x", "second.csv")
    file("a,b\n", "third.csv")
    loaded = read_csv_inferred(spark, str(tmp_path))
    assert (collect_sorted_rows(loaded.rows), loaded.record_count) == (
        [(1, value), (2, "x")],
        2,
    )

    file("b,a\ny,3\n", "swapped.csv")
    with pytest.raises(Exception, match="header"):
        read_csv_text(spark, str(tmp_path)).rows.collect()


@pytest.mark.parametrize(
    "sound", ["1,x\n", '1,"x\ny"\n'], ids=["single-line", "multi-line"]
)
@pytest.mark.parametrize(
    "broken", ["2\n", "2,x,y\n", '2,"cut off', '2,5" pipe\n3,6" pipe\n', '2,"a"b\n']
)
def test_malformed_record_fails_read(spark, file, sound, broken):
    # The malformed records are synthetic test data.
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv_text(spark, file("a,b\n" + sound + broken)).rows.collect()


def test_unclosed_quote_fails_before_multiline_records_are_assembled(spark, file):
    with pytest.raises(ValueError, match="unclosed quote"):
        read_csv_text(spark, file('a,b\n1,"open\n' + "2,x\n" * 1000))


def test_only_part_files_with_multiline_values_are_shuffled(spark, tmp_path, file):
    for folder, text in {
        "one": '1,"x\ny"\n',
        "two": '2,"x\ny"\n',
        "plain": "3,z\n" * 100,
    }.items():
        (tmp_path / folder).mkdir()
        file("a,b\n" + text, f"{folder}/part.csv")

    loaded = read_csv_text(spark, f"{tmp_path}/*/part.csv")

    assert collect_sorted_rows(loaded.rows) == [
        ("1", "x\ny"),
        ("2", "x\ny"),
        *[("3", "z")] * 100,
    ]
    assert loaded.record_count == 102
    assert sorted(get_scan_row_counts(loaded.rows, "part.csv")) == [6, 100]


def test_declared_types_are_cast_strictly(spark, file):
    with pytest.raises(Exception, match="Malformed double in column price: 12d"):
        read_csv_declared(
            spark, file("price\n12d\n"), {"price": "double"}
        ).rows.collect()


def test_schema_is_inferred_from_all_records(spark, file):
    leading_lines = (
        "whole,fraction,time,text,blank,code\n"
        + "01037,1,2023-05-17 09:30:00,1,,007\n" * 2000
    )
    path = file(leading_lines + "-2,1.0E-4,2023-05-17 09:30:00.25,1f,,008\n")

    df = read_csv_inferred(spark, path).rows
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "timestamp",
        "string",
        "string",
        "bigint",
    ]
    assert collect_sorted_rows(df)[0] == (
        -2,
        0.0001,
        datetime(2023, 5, 17, 9, 30, 0, 250000),
        "1f",
        None,
        8,
    )

    preferred_types = {
        "whole": "double",
        "text": "bigint",
        "blank": "timestamp",
        "code": "string",
    }
    df = read_csv_inferred(spark, path, preferred_types).rows
    assert [dtype for _, dtype in df.dtypes] == [
        "double",
        "double",
        "timestamp",
        "string",
        "timestamp",
        "string",
    ]


def test_declared_schema_ignores_header_names(spark, file):
    loaded = read_csv_declared(
        spark, file("what,ever\n1,2\n"), {"name": "string", "size": "bigint"}
    )
    assert (loaded.rows.columns, collect_sorted_rows(loaded.rows)) == (
        ["name", "size"],
        [("1", 2)],
    )


def test_accepts_header_only_file_and_rejects_empty_file(spark, file):
    loaded = read_csv_inferred(spark, file("a,b\n"))
    assert (loaded.rows.columns, loaded.rows.count(), loaded.record_count) == (
        ["a", "b"],
        0,
        0,
    )
    with pytest.raises(ValueError, match="empty"):
        read_csv_inferred(spark, file("", "nothing.csv"))


def test_rejects_non_utf8_encoding(spark, tmp_path):
    (tmp_path / "table.csv").write_bytes(
        "city\nS\N{LATIN SMALL LETTER A WITH TILDE}o\n".encode("latin-1")
    )
    with pytest.raises(ValueError, match="UTF-8"):
        read_csv_text(spark, str(tmp_path / "table.csv"))
