"""Fuzz the meter CSV parser against a pure Python reference using randomly corrupted synthetic lines."""

import math
import random
import re
from collections import Counter
from datetime import UTC, datetime, timedelta

from meterflow.sources.meter_csv import FIELDS, classify_lines
from tests.support import collect_records, table

VALID_LINES = (
    "2024-02-29 23:59:59,7,1,2.5,-3,,NaN,6e2,.7",
    "2025-06-30T10:05:50+17:30, 123456789012345678 ,1e30,2,3,4,5,6,7\r",
    "1025-10-09T00:00:00Z,0,,,,,,,",
)


def corrupt_line(line: str, rng: random.Random) -> str:
    for _ in range(rng.randint(1, 2)):
        position = rng.randrange(len(line))
        inserted = rng.choice(["", *"0123456789+-.:,eEdTZN \t\r\n_٣"])
        line = line[:position] + inserted + line[position + rng.randint(0, 1) :]
    return line


def parse_time(text: str) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)?",
        text,
        re.ASCII,
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    return timestamp if abs(timestamp.utcoffset()) <= timedelta(hours=18) else None


def is_number(text: str) -> bool:
    try:
        return set(text) <= set("0123456789+-.eE") and math.isfinite(float(text))
    except ValueError:
        return False


def parse_line(line: str) -> str | list:
    """Return the parsed values of a valid line, or the error status of an invalid one."""
    fields = [field.strip(" \t\r") for field in line.split(",")]
    if len(fields) != 9:
        return "bad_shape"
    timestamp, source_id, *measures = fields
    if parse_time(timestamp) is None:
        return "bad_time"
    if not (source_id.isascii() and source_id.isdigit() and len(source_id) <= 18):
        return "bad_source"
    if not all(text in ("", "NaN") or is_number(text) for text in measures):
        return "bad_measure"
    return [
        parse_time(timestamp),
        int(source_id),
        *(float(text) if is_number(text) else None for text in measures),
    ]


def test_parser_matches_reference_on_corrupted_lines(spark):
    rng = random.Random(1)
    lines = [corrupt_line(rng.choice(VALID_LINES), rng) for _ in range(30_000)]
    parsed_rows = collect_records(
        classify_lines(
            table(spark, "meter_csv_lines", [{"line_text": line} for line in lines])
        )
    )
    for row in parsed_rows:
        actual = (
            [row[name] for name in FIELDS]
            if row["status"] == "loaded"
            else row["status"]
        )
        assert actual == parse_line(row["line_text"]), row["line_text"]
    assert min(Counter(row["status"] for row in parsed_rows).values()) > 1000
