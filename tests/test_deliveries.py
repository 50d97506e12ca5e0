"""Tests for score file ingestion. All lines are synthetic, and many are deliberately malformed."""

import json
import random
from datetime import date

import pytest

from monthmill.jobs.bureau.scores import SCORE_FIELDS, load_score_files
from monthmill.sources.deliveries import parse_json_lines
from tests.compare import list_stored_months, collect_sorted_rows

LEAP_DAY = date(2024, 2, 29)


def load(spark, warehouse, tmp_path, file_format, lines):
    (tmp_path / "delivery.txt").write_bytes("\r\n".join(lines).encode())
    result = load_score_files(spark, str(tmp_path), file_format, warehouse)
    assert list_stored_months(result.scores) <= {"202402"}
    accepted = collect_sorted_rows(result.scores.read(spark).drop("anomes"))
    return accepted, [
        line for (line,) in collect_sorted_rows(result.quarantine.read(spark))
    ]


def test_csv_lines_are_strictly_parsed_or_quarantined(spark, warehouse, tmp_path):
    valid = {
        "1;;2024-02-29;": (1, None, LEAP_DAY, None),
        '002;0040;2024-02-29; "a, b ': (2, 40, LEAP_DAY, ' "a, b '),
        f"{'9' * 18};9999;2024-02-29;é\x85": (10**18 - 1, 9999, LEAP_DAY, "é\x85"),
    }
    invalid = [
        " ",
        "1;2;2024-02-29",
        '1;2;2024-02-29;"a;b"',
        ";2;2024-02-29;",
        "-1;2;2024-02-29;",
        " 1;2;2024-02-29;",
        f"{'1' * 19};2;2024-02-29;",
        "1;10000;2024-02-29;",
        "1;n/a;2024-02-29;",
        "1;٢;2024-02-29;",
        "1;2;2023-02-29;",
        "1;2;2024-2-29;",
        "1;2;;",
        "Customer_id;score;scored_on;remark",
    ]
    skipped = ["customer_id;score;scored_on;remark", ""]
    accepted, rejected = load(
        spark, warehouse, tmp_path, "csv", [*skipped, *valid, *invalid] * 2
    )
    assert accepted == [row for row in valid.values() for _ in range(2)]
    assert rejected == sorted(invalid * 2)


def test_json_lines_are_strictly_parsed_or_quarantined(spark, warehouse, tmp_path):
    def make_line(members):
        return '{"scored_on": "2024-02-29", ' + members + "}"

    valid = {
        make_line('"customer_id": -9223372036854775808'): (
            -(2**63),
            None,
            LEAP_DAY,
            None,
        ),
        make_line('"customer_id": 1, "score": null, "remark": ""'): (
            1,
            None,
            LEAP_DAY,
            "",
        ),
        make_line('"customer_id": 2, "score": "n/a", "score": -5'): (
            2,
            -5,
            LEAP_DAY,
            None,
        ),
        make_line('"customer_id": 3, "Score": "x", "n": {"a": 1, "a": []}'): (
            3,
            None,
            LEAP_DAY,
            None,
        ),
        make_line('"customer_id": 4, "remark": "a\\n\\"]"')
        + "\t ": (4, None, LEAP_DAY, 'a\n"]'),
        make_line('"customer_id": 5, "score": 1, "score": null, "_seal": {}'): (
            5,
            None,
            LEAP_DAY,
            None,
        ),
        make_line('"customer_id": 6, "score": {"a": 1, "a": 2}, "score": 7'): (
            6,
            7,
            LEAP_DAY,
            None,
        ),
        make_line('"\\u0063ustomer_id": 7, "x": 1e999, "remark": "\\u0000"'): (
            7,
            None,
            LEAP_DAY,
            "\0",
        ),
    }
    valid_line = make_line('"customer_id": 1')
    invalid_ids = [
        '"1"',
        "1.0",
        "1e3",
        "01",
        "true",
        "null",
        "[1]",
        "9223372036854775808",
        "1,",
    ]
    invalid_members = [
        '"score": 2147483648',
        '"score": 5, "score": "5"',
        '"score": ""',
        '"remark": 5',
        '"remark": {}',
        '"remark": {"a": 1, "a": 2}',
        '"remark": ' + "[" * 5000,
        '"score": 1e999',
        '"score": ' + "9" * 5000,
        '"scored_on": "2023-02-29"',
        '"scored_on": "2024-02-29T00:00"',
        '"scored_on": 20240229',
        '"other": NaN',
        "'other': 1",
        '"other": "raw\ttab"',
    ]
    invalid = [
        *(make_line(f'"customer_id": {value}') for value in invalid_ids),
        *(make_line(f'"customer_id": 1, {member}') for member in invalid_members),
        *(
            valid_line + suffix
            for suffix in (
                " x",
                "]",
                ",",
                valid_line,
                f",{valid_line}",
                ',{"_seal":"1"}]',
            )
        ),
        make_line('"Customer_id": 1'),
        valid_line[:-1],
        f"[{valid_line}]",
        "null",
        "\t",
    ]
    accepted, rejected = load(
        spark, warehouse, tmp_path, "json", ["", "   ", *valid, *invalid]
    )
    assert accepted == list(valid.values())
    assert rejected == sorted(invalid)


def test_unsupported_formats_are_rejected(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="xml"):
        load_score_files(spark, str(tmp_path), "xml", warehouse)


def parse_reference_json(line):
    """Return the expected row for a JSON line using Python's parser, or None if it is invalid."""
    try:
        record = json.loads(line, parse_constant=int)
        customer_id, score, date_str, remark = (
            record.get(field.name) for field in SCORE_FIELDS
        )
        scored_on = date.fromisoformat(date_str)
    except (ValueError, TypeError, AttributeError):
        return None
    checks = (
        type(customer_id) is int and -(2**63) <= customer_id < 2**63,
        score is None or (type(score) is int and -(2**31) <= score < 2**31),
        scored_on.isoformat() == date_str,
        remark is None or type(remark) is str,
    )
    return (customer_id, score, scored_on, remark) if all(checks) else None


def test_fuzzed_json_parsing_matches_reference_parser(spark):
    rng = random.Random(1)
    members = [
        '"score":5',
        '"remark":"a\\n"',
        '"score":[1,{}]',
        '"remark":{"a":1}',
        '"x":null',
    ]
    fuzz_tokens = [*'{}[]":, \t\\/0-.e', "", "", "null", "true", '"score":', '"a":1,']
    lines = set()
    while len(lines) < 30_000:
        parts = [
            '"customer_id":12',
            '"scored_on":"2024-02-29"',
            *rng.sample(members, 3),
        ]
        line = "{" + ",".join(rng.sample(parts, len(parts))) + "}"
        for _ in range(rng.randrange(4)):
            offset = rng.randrange(len(line) + 1)
            line = (
                line[:offset]
                + rng.choice(fuzz_tokens)
                + line[offset + rng.randrange(2) :]
            )
        lines.add(line)
    sorted_lines = sorted(lines)
    df = spark.createDataFrame([(line,) for line in sorted_lines], "line string")
    for line, row in zip(
        sorted_lines, parse_json_lines(df, SCORE_FIELDS).collect(), strict=True
    ):
        assert (row[1:5] if row.accepted else None) == parse_reference_json(line), line
