"""Fuzzed CSV and JSON landing lines, and a pure-Python reference parser to validate them.

All lines are synthetic, and many are deliberately corrupted.
"""

import json
import re
from datetime import UTC, datetime
from random import Random

from pyspark.sql.types import DataType, StructType

from spendloom.sources import schemas
from spendloom.sources.feeds import FEEDS

_INTEGERS = ["1", "2", "-3", "007", "-0", str(2**53 + 1), "0" * 25 + "4"]
_WIDEST_INTEGERS = [2**63 - 1, -(2**63)]
_BAD_INTEGERS = [str(2**63), str(-(2**63) - 1), "1.0", "1e3", "+1", " 1", "x", "-", "١"]
_DATES = ["2025-03-01", "2025-03-02", "2024-02-29", "2000-02-29"]
_BAD_DATES = [
    "2025-02-29",
    "1900-02-29",
    "2025-04-31",
    "2025-3-1",
    "03/01/2025",
    "2025-03-01 ",
]

# Maps each data type to (valid strings, invalid strings).
_SAMPLE_VALUES_BY_TYPE = {
    schemas.DATE: (_DATES, _BAD_DATES),
    schemas.TIMESTAMP_NTZ: (
        ["2025-03-09 02:30:00", "2025-03-01 23:59:59"],
        [
            "2025-03-01 24:00:00",
            "2025-03-01T10:00:00",
            "2025-03-01 10:00",
            "2025-03-01 10:00:60",
        ],
    ),
    schemas.TIMESTAMP: (
        ["2025-03-01T23:59:59Z"],
        ["2025-03-01T10:00:00", "2025-03-01 10:00:00Z", "2025-02-30T10:00:00Z"],
    ),
    schemas.INTEGER: (_INTEGERS, _BAD_INTEGERS),
    schemas.NUMBER: (
        ["1", "-0.005", "12.50", "0.333333"],
        ["NaN", "Infinity", ".5", "5.", "1d"],
    ),
    schemas.TEXT: (
        ["plain", " padded ", "a,b", 'say "hi"', '"', '","', "back\\", "é😀", "5"],
        [],
    ),
}

_JSON_EDGE_CASES = [
    "{}",
    " { } ",
    "null",
    "[]",
    '[{"date":"2025-03-01"}]',
    '"text"',
    "7",
    " ",
    "{},{}",
    "{}{}",
    "{} x",
    '{},{"closing":"item"}]}',
    '{"closing":"item"}',
    '{"damaged":"x","items":[1]}',
    "{'date':'2025-03-01'}",
    '{"date":"2025-03-01",}',
    '{"date":20250301}',
    '{"date":""}',
    '{"Date":"nonsense"}',
    '{"d\\u0061te":"2025\\u002d03-01"}',
    '{"date":"nonsense","date":"2025-03-01"}',
    '{"date":"2025-03-01","date":null}',
    '{"date":"2025-03-01","date":"nonsense"}',
    '{"campaign":{"id":"x","id":5,"name":"kept"}}',
    '{"campaign":{"id":{"a":[1]},"id":5,"name":"kept"},"metrics":{"clicks":2}}',
    '{"campaign":7,"campaign":{"id":5}}',
    '{"campaign":[{"id":1}],"campaign":{"id":5},"date":"2025-03-01"}',
    '{"campaign":{"id":5,"name":"lost"},"campaign":{"id":6}}',
    '{"campaign":[]}',
    '{"campaign":"{}"}',
    '{"campaign":""}',
    '{"campaign":{"name":5}}',
    '{"campaign":{"name":true}}',
    '{"campaign":{"name":{"a":"b"}}}',
    '{"campaign":{"name":""}}',
    '{"campaign":{"name":"\\ud83d\\ude00 \\n \\/ \\"q\\""}}',
    '{"campaign":{"name":"tab\there"}}',
    '{"campaign":{"name":"bad \\x escape"}}',
    '{"metrics":{"clicks":""}}',
    '{"metrics":{"clicks":true}}',
    '{"metrics":{"conversions":1e-3}}',
    '{"metrics":{"conversions":NaN}}',
    '{"metrics":{"conversions":2, "more":{"deep":[1,{"x":null}]}}, "tags":["a"], "ok":false}',
]


def _random_value_text(random: Random, kind: DataType, faults: float) -> str | None:
    valid, invalid = _SAMPLE_VALUES_BY_TYPE[kind]
    if random.random() < 0.1:
        return None
    return random.choice(invalid if invalid and random.random() < faults else valid)


def _random_csv_line(random: Random, schema: StructType, faults: float) -> str:
    def make_field(kind: DataType) -> str:
        text = _random_value_text(random, kind, faults) or ""
        is_quoted = '"' in text or "," in text or random.random() < 0.15
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    return ",".join(make_field(column.dataType) for column in schema)


def _random_json_line(random: Random, kind: DataType, faults: float) -> str:
    if isinstance(kind, StructType):
        members = [
            f'"{field.name}":{_random_json_line(random, field.dataType, faults)}'
            for field in kind
        ]
        members += random.sample(
            ['"extra":1', '"list":["}"]'], random.choice([0, 0, 1])
        )
        sampled_members = random.sample(
            members, len(members) - random.choice([0, 0, 0, 1])
        )
        return "{" + random.choice([",", ", ", " ,\t"]).join(sampled_members) + "}"
    text = _random_value_text(random, kind, faults)
    is_unquoted = (
        text and kind in (schemas.INTEGER, schemas.NUMBER) and random.random() < 0.6
    )
    if is_unquoted and (faults or not text.startswith("00")):
        return text
    return json.dumps(text, ensure_ascii=random.random() < 0.5)


def _corrupt_line(random: Random, line: str) -> str:
    offset = random.randrange(len(line))
    suffixes = ["", '"' + line[offset:], "," + line[offset:], line[offset + 1 :]]
    return line[:offset] + random.choice(suffixes)


def generate_fuzzed_lines(seed: int = 1, files_per_feed: int = 150) -> list[dict]:
    """Generate ``landing_lines`` rows with one large valid file and many small fuzzed files per feed."""
    random = Random(seed)
    files = [("google", [line]) for line in _JSON_EDGE_CASES] + [("other", ["a", "b"])]
    for number in _WIDEST_INTEGERS:
        files += [
            ("visits", ["header", f'2025-03-01,{number},,"{number}",7']),
            (
                "google",
                [f'{{"campaign":{{"id":{number}}},"metrics":{{"clicks":"{number}"}}}}'],
            ),
        ]
    for feed in FEEDS:
        make_line = _random_json_line if feed.is_nested else _random_csv_line
        header = [] if feed.is_nested else [",".join(feed.record.names)]
        valid_lines = [make_line(random, feed.record, 0) for _ in range(40)]
        files += [
            (feed.name, [*header, *valid_lines, "", valid_lines[0]]),
            (feed.name, header * 2),
        ]
        for _ in range(files_per_feed):
            line = make_line(random, feed.record, 0.08)
            line = _corrupt_line(random, line) if random.random() < 0.4 else line
            files.append((feed.name, [*header, random.choice(valid_lines), line]))
    columns = schemas.LANDING_LINES.names
    return [
        dict(zip(columns, (file_id, line_no, feed, f"{feed}-{file_id % 9}", text)))
        for file_id, (feed, lines) in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]


class _MalformedLineError(Exception):
    pass


def _parse_value(text: str, kind: DataType, exponents: bool = False):
    """Parse ``text`` as the given data type, raising ValueError if it is invalid."""

    def require_match(pattern: str) -> str:
        if not re.fullmatch(pattern, text, re.ASCII):
            raise ValueError(text)
        return text

    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"\d\d:\d\d:\d\d"
    if kind == schemas.DATE:
        return datetime.fromisoformat(require_match(date_pattern)).date()
    if kind == schemas.TIMESTAMP_NTZ:
        return datetime.strptime(
            require_match(f"{date_pattern} {time_pattern}"), "%Y-%m-%d %H:%M:%S"
        )
    if kind == schemas.TIMESTAMP:
        return datetime.fromisoformat(
            require_match(f"{date_pattern}T{time_pattern}Z")
        ).astimezone(UTC)
    if kind == schemas.NUMBER:
        return float(
            require_match(r"-?\d+(\.\d+)?" + (r"([eE][-+]?\d+)?" if exponents else ""))
        )
    if kind == schemas.INTEGER and not -(2**63) <= int(require_match(r"-?\d+")) < 2**63:
        raise ValueError(text)
    return int(text) if kind == schemas.INTEGER else text


def _parse_csv_line(line: str, schema: StructType) -> list:
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    if len(fields) != len(schema):
        raise _MalformedLineError
    for index, field in enumerate(fields):
        if '"' in field:
            unquoted = field[1:-1]
            if field != f'"{unquoted}"' or '"' in unquoted.replace('""', ""):
                raise _MalformedLineError
            fields[index] = unquoted.replace('""', '"')
    return [
        _parse_value(text, column.dataType) if text else None
        for text, column in zip(fields, schema)
    ]


class _RawJsonNumber(str):
    """The unparsed source text of a JSON number."""


def _parse_json_line(line: str, schema: StructType) -> list:
    def flatten(value, kind: DataType) -> list:
        if isinstance(kind, StructType):
            if not isinstance(value, dict | None):
                raise ValueError(value)
            return [
                leaf
                for field in kind
                for leaf in flatten((value or {}).get(field.name), field.dataType)
            ]
        if value is None:
            return [None]
        if not isinstance(value, str) or (
            kind == schemas.TEXT and isinstance(value, _RawJsonNumber)
        ):
            raise ValueError(value)
        return [_parse_value(value, kind, exponents=True)]

    try:
        record = json.loads(
            line,
            parse_int=_RawJsonNumber,
            parse_float=_RawJsonNumber,
            parse_constant=int,
        )
    except ValueError:
        raise _MalformedLineError from None
    if not isinstance(record, dict):
        raise _MalformedLineError
    return flatten(record, schema)


def validate_lines(lines: list[dict]) -> list[dict]:
    """Return each data line of a known feed with its flattened ``values`` or a rejection ``reason``."""
    feeds = {feed.name: feed for feed in FEEDS}
    results = []
    for line in lines:
        feed = feeds.get(line["feed"])
        if (
            not feed
            or not line["line_text"]
            or (line["line_no"] == 1 and not feed.is_nested)
        ):
            continue
        values = reason = None
        try:
            values = (_parse_json_line if feed.is_nested else _parse_csv_line)(
                line["line_text"], feed.record
            )
        except _MalformedLineError:
            reason = "structure"
        except ValueError:
            reason = "value"
        results.append({**line, "values": values, "reason": reason})
    return results


def get_loadable_rows(lines: list[dict], feed: str) -> list[tuple]:
    """Return ``(file_id, line_no, *values)`` rows for a feed, excluding files with any invalid line."""
    feed_lines = [line for line in validate_lines(lines) if line["feed"] == feed]
    rejected_file_ids = {line["file_id"] for line in feed_lines if line["reason"]}
    accepted_lines = (
        line for line in feed_lines if line["file_id"] not in rejected_file_ids
    )
    return [
        (line["file_id"], line["line_no"], *line["values"]) for line in accepted_lines
    ]
