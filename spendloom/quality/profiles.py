"""Column profiling for tables and schema drift detection for landed JSON."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendloom.operators.costly import repartition_if_few_splits
from spendloom.sources import json_lines
from spendloom.sources.feeds import GOOGLE, LINE_KEY, Feed


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus total characters for strings.

    Columns are unpivoted into a narrow DataFrame with one slot per data type and counted by value.
    This is several times cheaper than a distinct count per column, each of which would process
    rows as wide as the whole table.
    """
    dtypes = dict(df.dtypes)
    slots = {
        dtype: f"slot_{i}"
        for i, dtype in enumerate(dict.fromkeys(["string", *dtypes.values()]))
    }
    stack_args = (
        ", ".join(
            [
                str(position),
                *(column if slot_type == dtype else "NULL" for slot_type in slots),
            ]
        )
        for position, (column, dtype) in enumerate(dtypes.items())
    )
    stack_sql = f"stack({len(dtypes)}, {', '.join(stack_args)}) AS (place, {', '.join(slots.values())})"
    is_null = " AND ".join(f"{slot} IS NULL" for slot in slots.values())
    stats = (
        df.selectExpr(stack_sql)
        .groupBy("place", *slots.values())
        .count()
        .groupBy("place")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr(f"sum(if({is_null}, count, 0)) AS null_count"),
            F.expr(f"count_if(NOT ({is_null})) AS distinct_count"),
            F.expr(f"sum(count * length({slots['string']})) AS text_length"),
        )
    )
    columns = df.sparkSession.tvf.posexplode(F.lit(list(dtypes))).toDF(
        "place", "column_name"
    )
    is_text = F.col("column_name").isin(
        [column for column in dtypes if dtypes[column] == "string"]
    )
    return (
        columns.join(stats, "place", "left")
        .fillna(0)
        .withColumn("text_length", F.when(is_text, F.col("text_length")))
        .selectExpr(f"'{table_name}' AS table_name", "* EXCEPT (place)")
    )


def _get_field_paths(schema: StructType) -> list[str]:
    structs = [field for field in schema if isinstance(field.dataType, StructType)]
    return schema.names + [
        f"{field.name}.{name}" for field in structs for name in field.dataType.names
    ]


def detect_json_schema_drift(lines: DataFrame, feed: Feed = GOOGLE) -> DataFrame:
    """List the fields and JSON types in the feed's landed lines, flagging declared fields."""
    feed_lines = lines.where(F.col("feed") == feed.name).select(*LINE_KEY, "line_text")
    return (
        json_lines.members(repartition_if_few_splits(feed_lines, *LINE_KEY))
        .groupBy("member_path", "json_type")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT file_id) AS file_count"),
        )
        .withColumn(
            "declared", F.col("member_path").isin(_get_field_paths(feed.record))
        )
    )
