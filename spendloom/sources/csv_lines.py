"""Validate and parse CSV lines stored in the ``line_text`` column.

A field is either fully quoted, with embedded quotes doubled, or contains no quotes. Whitespace is
preserved, backslashes are literal, and empty fields are null. ``from_csv`` is not used for
validation because it silently repairs stray quotes and pads short lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from spendloom.operators.costly import with_column_once
from spendloom.sources.schemas import TEXT
from spendloom.sources.values import CSV_PATTERNS, Patterns, any_of, whole

_FIELD_PATTERN = any_of('"(?:[^"]++|"")*+"', '[^",]*+')


def _typed_field_pattern(kind: DataType, patterns: Patterns) -> str:
    if kind == TEXT:
        return _FIELD_PATTERN
    return any_of(patterns[kind], f'"{patterns[kind]}"', '""', "")


def with_reason(
    lines: DataFrame, schema: StructType, patterns: Patterns = CSV_PATTERNS
) -> DataFrame:
    """Validate each line and add ``reason``: null if valid, 'structure' for invalid quoting or a
    wrong field count, and 'value' otherwise."""
    valid_pattern = ",".join(
        _typed_field_pattern(field.dataType, patterns) for field in schema
    )
    structure_pattern = ",".join([_FIELD_PATTERN] * len(schema))
    reason_expr = f"""CASE WHEN line_text RLIKE r'{whole(valid_pattern)}' THEN NULL
                      WHEN line_text RLIKE r'{whole(structure_pattern)}' THEN 'value'
                      ELSE 'structure' END"""
    return with_column_once(lines, "reason", F.expr(reason_expr))


def with_values(valid_lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines that passed validation and append the schema's typed columns."""
    # The group captures a field without its outer quotes. Most lines need only a split.
    capture_pattern = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?,'
    fields_expr = f"""if(contains(line_text, '"'),
                    regexp_extract_all(line_text || ',', r'{capture_pattern}'),
                    split(line_text, ','))"""

    def build_value_expr(index: int, field: StructField) -> str:
        raw_value = f"nullif(_fields[{index}], '')"
        if field.dataType == TEXT:
            return f"""replace({raw_value}, '""', '"') AS {field.name}"""
        return f"CAST({raw_value} AS {field.dataType.simpleString()}) AS {field.name}"

    value_exprs = (build_value_expr(index, field) for index, field in enumerate(schema))
    return valid_lines.withColumn("_fields", F.expr(fields_expr)).selectExpr(
        *valid_lines.columns, *value_exprs
    )
