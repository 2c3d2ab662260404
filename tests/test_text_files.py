"""Tests for reading text files of unknown encoding, using synthetic files on disk."""

import csv
import io
import random
import re
from datetime import date

import pytest
from pyspark.errors import PySparkException

from saldo.sources.text_files import (
    MOST_LINES_PER_RECORD,
    read_delimited,
    read_lines,
    read_records,
    read_small_file,
)
from tests.support import as_multiset, executed_plans, rows, settings

COLUMNS = {"id": "bigint", "day": "date", "name": "string"}
NAMES = ["Ёлка", " отступ ", 'ООО "Щит; меч"', "конец\\", "€ №1", None]
NAMES += ["две\nстроки", '\r\n\n"\n;\r']


@pytest.fixture
def tiny_splits(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        yield


def test_lines_are_numbered_and_decoded_across_splits(spark, tmp_path, tiny_splits):
    lines = [f"line {n}" for n in range(300)] + [
        "",
        "только последняя строка выдаёт кодировку",
    ]
    (tmp_path / "old.csv").write_bytes("\r\n".join(lines).encode("cp1251"))

    actual = rows(read_lines(spark, tmp_path), "line_no", "line_text", "encoding")

    assert actual == [
        (line_no, line, "cp1251") for line_no, line in enumerate(lines, 1)
    ]


def test_csv_round_trips_across_encodings_and_dialects(spark, tmp_path, tiny_splits):
    records = [(n, date(2018, 1, 1), name) for n, name in enumerate(NAMES * 10)]
    for encoding, separator in [("utf-8", ";"), ("utf-8-sig", ","), ("cp1251", ";")]:
        buffer = io.StringIO()
        reordered = [row[::-1] for row in [("ID", " Day", "name"), *records]]
        csv.writer(buffer, delimiter=separator).writerows(reordered)
        (tmp_path / f"{encoding}.csv").write_bytes(buffer.getvalue().encode(encoding))

    actual_df = read_delimited(spark, tmp_path, COLUMNS).drop("file_path")

    expected = [
        (*record, e) for record in records for e in ("utf-8", "utf-8", "cp1251")
    ]
    assert as_multiset(actual_df.collect()) == as_multiset(expected)


@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("id;name\n1;a\n2;b;c\n", "line 3: malformed"),
        ('id;name\n1;"a\n2;b\n', "line 2: malformed"),
        ("id;surprise\n1;a\n", "line 2: header"),
    ],
)
def test_invalid_line_raises_with_file_name_and_line_number(
    spark, tmp_path, content, message
):
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(PySparkException, match=f"bad.csv, {message}"):
        read_delimited(spark, tmp_path, COLUMNS).collect()


def test_read_small_file_preserves_text_after_unclosed_quote(spark, tmp_path):
    (tmp_path / "small.csv").write_bytes('Ж\r\n\n"a\nb";c\nd"e\nf'.encode("cp1251"))

    actual = rows(
        read_small_file(spark, tmp_path / "small.csv"), "line_no", "line_text"
    )

    assert actual == [(1, "Ж"), (2, ""), (3, '"a\nb";c'), (4, 'd"e\nf')]


@pytest.mark.parametrize(
    ("first", "last", "between"),
    [
        ('5" pipe', '6" pipe', 3),
        ('5"', '6"', 3),
        ('"open', 'close"', MOST_LINES_PER_RECORD),
    ],
)
def test_stray_quotes_do_not_merge_lines(spark, tmp_path, first, last, between):
    lines = ["id;name", f"1;{first}", *["2;plain"] * between, f"3;{last}"]
    (tmp_path / "stray.csv").write_text("\n".join(lines))

    assert rows(read_records(spark, tmp_path), "line_no", "line_text") == [
        *enumerate(lines, 1)
    ]
    with pytest.raises(PySparkException, match="stray.csv, line 2: malformed"):
        read_delimited(spark, tmp_path, COLUMNS).collect()


def test_records_spanning_blocks_match_sequential_reference(
    spark, tmp_path, monkeypatch, either_join
):
    max_lines = 5
    monkeypatch.setattr("saldo.sources.text_files.MOST_LINES_PER_RECORD", max_lines)
    opening_lines = ['1;"a', '"']
    closing_lines = ['b";2', '"']
    other_lines = ["plain", "", 'x"y', '"a";"b"']
    rng, expected = random.Random(0), []
    for name, plain_weight in [("dense", 1), ("mixed", 3), ("sparse", 12)]:
        lines = [
            "id;name",
            *rng.choices(
                opening_lines + closing_lines + other_lines * plain_weight, k=600
            ),
        ]
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        records = dict(enumerate(lines, 1))
        boundaries = [
            line_no
            for line_no, line in records.items()
            if line in opening_lines + closing_lines
        ]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=False):
            if (
                records[start] in opening_lines
                and records[end] in closing_lines
                and end - start < max_lines
            ):
                records[start] = "\n".join(
                    [records.pop(n) for n in range(start, end + 1)]
                )
        expected += [(name, *record) for record in sorted(records.items())]

    assert (
        rows(read_records(spark, tmp_path), "file_name", "line_no", "line_text")
        == expected
    )


def test_utf16_read_materializes_raw_content_once_and_shuffles_once(spark, tmp_path):
    records = ["\N{BYTE ORDER MARK}id;name", *[f'{n};"a\nb"' for n in range(3000)]]
    (tmp_path / "wide.csv").write_bytes("\n".join(records).encode("utf-16le"))

    low_broadcast_threshold = settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    )
    with low_broadcast_threshold, executed_plans(spark) as plans:
        actual_df = read_records(spark, tmp_path, utf16=True)
        for _ in range(2):
            assert [
                text for _, text in rows(actual_df, "line_no", "line_text")
            ] == records

    def count_matching_plans(operator, column):
        return sum(
            bool(re.search(rf"\) {operator}\nInput.*{column}#", plan)) for plan in plans
        )

    assert count_matching_plans("Exchange", "line_text") == 1
    assert count_matching_plans("WriteFiles", "content") == 1


def test_mixed_encoding_files_are_each_read_once_with_detected_encoding(
    spark, tmp_path
):
    expected = []
    for encoding in ("cp1251", "utf-16be", "utf-16le", "utf-8"):
        header = "\N{BYTE ORDER MARK}id;name" if "16" in encoding else "id;name"
        (tmp_path / encoding).write_bytes(f'{header}\n1;"Ё\nж"\n'.encode(encoding))
        expected += [
            (encoding, encoding, 1, header),
            (encoding, encoding, 2, '1;"Ё\nж"'),
        ]

    actual_df = read_records(spark, tmp_path, utf16=True)

    assert rows(actual_df, "file_name", "encoding", "line_no", "line_text") == expected


def test_utf16_is_not_split_on_misaligned_line_feed_bytes(spark, tmp_path, tiny_splits):
    # In either byte order, this text contains line feed bytes spanning code point boundaries.
    false_lf_text = "".join(
        map(chr, [0x0100, 0x0A05, 0x0100, 0x0A00, 0x0A00, 0x040A, 0x1F60A])
    )
    records = [
        "\N{BYTE ORDER MARK}id;name",
        *[f'{n};"{false_lf_text}\n{false_lf_text[:n]}"' for n in range(60)],
    ]
    for encoding in ("utf-16le", "utf-16be"):
        (tmp_path / encoding).write_bytes("\r\n".join(records).encode(encoding))
    (tmp_path / "damaged").write_bytes("a\nb".encode("utf-16")[:-1])

    actual = (
        read_records(spark, tmp_path, utf16=True)
        .orderBy("file_name", "line_no")
        .collect()
    )

    assert [row.line_text for row in actual[2:]] == records * 2
    assert {row.encoding for row in read_lines(spark, tmp_path).collect()} == {"cp1251"}
