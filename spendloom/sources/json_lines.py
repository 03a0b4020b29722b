"""Validate and parse JSON lines stored in the ``line_text`` column.

A valid line is a single JSON object whose known fields are absent, null or of their declared type.
Numbers may be quoted and must be finite as doubles, unknown fields are ignored, and the last value
of a duplicate key is used. Schemas may nest objects one level deep.

On its own, ``from_json`` ignores content after the first value and cannot distinguish ``5`` from
``"5"`` when reading strings. To use it for validation, each line is preprocessed:

* a marker is inserted after the opening quote of every string, and all fields are then read as
  strings whose first character identifies the JSON type;
* the line is wrapped in an array and followed by an unmarked sentinel record, which is parsed as
  the second and last element only if the line contains exactly one value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from spendloom.operators.costly import with_column_once
from spendloom.sources.schemas import INTEGER, NUMBER, TEXT
from spendloom.sources.values import (
    JSON_PATTERNS,
    FINITE_NUMBER_PATTERN,
    Patterns,
    any_of,
    whole,
)

_STRING_MARKER = "s"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NO_LEADING_ZERO = r"(?!-?0\d)"
_SCALAR_PATTERN = any_of(
    _STRING_PATTERN, _NO_LEADING_ZERO + JSON_PATTERNS[NUMBER], "true", "false", "null"
)


def with_reason(
    lines: DataFrame, schema: StructType, patterns: Patterns = JSON_PATTERNS
) -> DataFrame:
    """Add a ``reason`` column: null if the line is valid, 'structure' if it is not a single JSON
    object, and 'value' otherwise. Lines that match the fast-path regex skip parsing."""
    line = F.col("line_text")
    slow_path_line = F.when(
        ~line.rlike(whole(_fast_path_pattern(schema, patterns))), line
    )
    parsed = _parse_marked(
        slow_path_line, f"STRUCT<{_marked_fields_ddl(schema)}, closing: STRING>"
    )
    return with_column_once(lines, "_parsed", parsed).selectExpr(
        *lines.columns,
        f"""CASE WHEN _parsed IS NULL THEN NULL
                 WHEN {_SINGLE_OBJECT_SQL} IS NULL THEN 'structure'
                 WHEN NOT ({_fields_valid_sql("_parsed.items[0]", schema, patterns)}) THEN 'value'
            END AS reason""",
    )


def with_values(valid_lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse validated lines and append the schema's columns."""
    record = F.from_json("line_text", _lenient_parse_type(schema)).cast(schema)
    return valid_lines.withColumn("_record", record).select(
        *valid_lines.columns, "_record.*"
    )


def members(lines: DataFrame) -> DataFrame:
    """Return one row per line, ``member_path`` and ``json_type``, including one level of nesting.

    Lines that are not a single JSON object produce no rows.
    """
    top_name = "substr(top.key, 2)"
    inner_name = "substr(nested.key, 2)"
    inner_object = "if(startswith(top.value, '{'), top.value, NULL)"
    fields_sql = f"""flatten(transform(map_entries({_SINGLE_OBJECT_SQL}), top -> concat(
        array({_describe_field_sql(top_name, "top.value")}),
        coalesce(
            transform(map_entries(from_json({inner_object}, 'MAP<STRING, STRING>')),
                      nested -> {_describe_field_sql(f"{top_name} || '.' || {inner_name}", "nested.value")}),
            array()))))"""
    parsed = _parse_marked(F.col("line_text"), "MAP<STRING, STRING>")
    return with_column_once(lines, "_parsed", parsed).selectExpr(
        *lines.columns, f"inline(array_distinct({fields_sql}))"
    )


def _fast_path_pattern(kind: DataType, patterns: Patterns) -> str:
    """Build a regex that matches only valid values. Unknown fields must be scalars to match."""
    if isinstance(kind, StructType):
        known_fields = (
            f'"{f.name}": ?{any_of(_fast_path_pattern(f.dataType, patterns), "null")}'
            for f in kind
        )
        field_pattern = any_of(
            *known_fields, rf'"(?!{any_of(*kind.names)}")\w++": ?{_SCALAR_PATTERN}'
        )
        return rf'\{{(?:{field_pattern}(?:, ?(?=")|(?=\}})))*+\}}'
    if kind == TEXT:
        return _STRING_PATTERN
    value = FINITE_NUMBER_PATTERN + patterns[kind] if kind == NUMBER else patterns[kind]
    unquoted = _NO_LEADING_ZERO + value
    quoted = f'"{value}"'
    return any_of(unquoted, quoted) if kind in (INTEGER, NUMBER) else quoted


def _parse_marked(line: Column, object_type: str) -> Column:
    marked = F.regexp_replace(line, r'"((?:[^"\\]++|\\.)*+"?)', f'"{_STRING_MARKER}$1')
    document = F.concat(F.lit('{"items":['), marked, F.lit(',{"closing":"item"}]}'))
    return F.from_json(
        document, f"items ARRAY<{object_type}>, damaged STRING", _STRICT_JSON_OPTIONS
    )


_SINGLE_OBJECT_SQL = """CASE WHEN _parsed.damaged IS NULL AND array_size(_parsed.items) = 2
                        AND get(_parsed.items, 1).closing = 'item' THEN _parsed.items[0] END"""


def _marked_fields_ddl(schema: StructType) -> str:
    return ", ".join(f"{_STRING_MARKER}{name}: STRING" for name in schema.names)


def _fields_valid_sql(
    marked_object: str, schema: StructType, patterns: Patterns
) -> str:
    """Build a SQL predicate checking that every schema field is null or of its declared type."""
    conditions = []
    for field in schema:
        field_sql = f"{marked_object}.{_STRING_MARKER}{field.name}"
        kind = field.dataType
        if isinstance(kind, StructType):
            inner = f"from_json({field_sql}, 'STRUCT<{_marked_fields_ddl(kind)}>')"
            is_valid = f"startswith({field_sql}, '{{') AND {_fields_valid_sql(inner, kind, patterns)}"
        elif kind == TEXT:
            is_valid = f"startswith({field_sql}, '{_STRING_MARKER}')"
        else:
            is_valid = (
                f"{field_sql} RLIKE r'{whole(f'{_STRING_MARKER}?{patterns[kind]}')}'"
            )
        if kind == NUMBER:
            number = f"trim(LEADING '{_STRING_MARKER}' FROM {field_sql})"
            is_valid += f" AND abs(try_cast({number} AS DOUBLE)) < double('infinity')"
        conditions.append(f"({field_sql} IS NULL OR {is_valid})")
    return " AND ".join(conditions)


def _lenient_parse_type(kind: DataType) -> DataType:
    """Return the type to parse with, since Spark reads a quoted bigint or double as null."""
    if isinstance(kind, StructType):
        return StructType(
            [StructField(f.name, _lenient_parse_type(f.dataType)) for f in kind]
        )
    return DecimalType(19, 0) if kind == INTEGER else TEXT


def _describe_field_sql(path_sql: str, field_sql: str) -> str:
    return f"""struct({path_sql} AS member_path, CASE
        WHEN {field_sql} IS NULL THEN 'null'
        WHEN startswith({field_sql}, '{_STRING_MARKER}') THEN 'string'
        WHEN startswith({field_sql}, '{{') THEN 'object'
        WHEN startswith({field_sql}, '[') THEN 'array'
        WHEN {field_sql} IN ('true', 'false') THEN 'boolean'
        ELSE 'number' END AS json_type)"""
