"""Left joins that stay parallel when the join key is skewed.

Adaptive query execution (AQE) handles skew only if both sides come directly from a shuffle,
and never on the right side of a left join. These joins cover the other cases by salting: rows
with a hot key are distributed across several salts, and the other side's rows for that key are
replicated once per salt. Other keys are not replicated, and the result matches an unsalted join.

Salts are computed deterministically from row values. They are therefore stable across input
partitionings and task retries, and do not block predicate pushdown.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.session import get_shuffle_partitions

MIN_ROWS_PER_SALT = 200
SALTS_PER_PARTITION = 8
MAX_BROADCAST_BYTES = 64 * 2**20


def fits_broadcast(rows: DataFrame, limit: int | None = None) -> bool:
    """Return whether the estimated in-memory size of ``rows`` is at most ``limit`` bytes.

    ``limit`` defaults to ``MAX_BROADCAST_BYTES``. This scans the data: file sizes are unreliable
    because duplicate rows compress so well. Nested values are sized by their string representation.
    """
    var_len_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary") or "<" in dtype
    ]
    length_exprs = [
        f"zeroifnull(octet_length(string({name})))" for name in var_len_cols
    ]
    row_size_expr = " + ".join([f"{8 * (len(rows.columns) + 1)}L", *length_exprs])
    size_bytes = rows.selectExpr(f"zeroifnull(sum({row_size_expr}))").first()[0]
    return size_bytes <= (MAX_BROADCAST_BYTES if limit is None else limit)


def _find_hot_keys(counts: DataFrame, key: str) -> DataFrame:
    """Return each key that needs more than one salt (``_hot``) and its salt count (``_salts``).

    Fewer than ``num_buckets`` keys can each hold more than ``1 / num_buckets`` of the rows, which
    bounds the broadcast size.
    """
    num_buckets = SALTS_PER_PARTITION * get_shuffle_partitions(counts.sparkSession)
    rows_per_salt = counts.selectExpr(
        f"greatest(sum(count) / {num_buckets}, {MIN_ROWS_PER_SALT})"
    ).scalar()
    return F.broadcast(
        counts.withColumn("_salts", F.ceil(F.col("count") / rows_per_salt))
        .where("_salts > 1")
        .selectExpr(f"{key} AS _hot", "_salts")
    )


def _salt_join_inputs(
    skewed: DataFrame,
    other: DataFrame,
    key: str,
    distinct_by: Sequence[str],
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both join inputs; ``other`` also gets ``_salts``, null for non-hot keys.

    Identical rows hash to the same salt. Without ``distinct_by``, they are therefore collapsed to
    a count that is split across the salts as ``_copies``. :func:`_expand_counted_rows` restores
    them after the join.
    """
    hot_keys = _find_hot_keys(counts or skewed.groupBy(key).count(), key)
    columns = skewed.columns
    is_hot = F.expr(f"{key} <=> _hot")
    num_salts = "nvl(_salts, 1)"
    salt = f"pmod(xxhash64({', '.join(distinct_by or columns)}), {num_salts})"
    if distinct_by:
        salted = skewed.join(hot_keys, is_hot, "left").selectExpr(
            *columns, f"{salt} AS _salt"
        )
    else:
        salted = (
            skewed.groupBy(*columns)
            .agg(F.expr("count(*) AS _copies"))
            .join(hot_keys, is_hot, "left")
            .selectExpr(
                "*", f"explode(sequence(1L, least(_copies, {num_salts}))) AS _turn"
            )
            .selectExpr(
                *columns,
                f"({salt} + _turn) % {num_salts} AS _salt",
                f"(_copies - _turn) DIV {num_salts} + 1 AS _copies",
            )
        )
    replicated = other.join(hot_keys, F.expr(f"{key} = _hot"), "left").selectExpr(
        *other.columns, "_salts", f"explode(sequence(0L, {num_salts} - 1)) AS _salt"
    )
    return salted, replicated


def _expand_counted_rows(rows: DataFrame) -> DataFrame:
    """Repeat each row ``_copies`` times, if that column is present."""
    if "_copies" not in rows.columns:
        return rows
    explode_expr = "explode(array_repeat(true, int(nvl(_copies, 1)))) AS _copy"
    return rows.selectExpr("*", explode_expr).drop("_copies", "_copy")


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    distinct_by: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left join ``rows``, which may have hot keys, to a lookup ``table`` with one row per key.

    ``distinct_by`` optionally lists columns known to distinguish rows with the same key, avoiding
    the shuffle that counts duplicates. ``counts`` avoids the scan for hot keys by supplying a
    precomputed row ``count`` for every high-frequency key.
    """
    rows, table = _salt_join_inputs(rows, table, key, distinct_by, counts)
    # Making uniqueness explicit lets Spark eliminate the join if no lookup column is used.
    deduplicated = table.drop("_salts").dropDuplicates([key, "_salt"])
    return _expand_counted_rows(
        rows.join(deduplicated, [key, "_salt"], "left").drop("_salt")
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, distinct_by: Sequence[str] = ()
) -> DataFrame:
    """Left join to ``lookup_df``, broadcasting it to avoid a shuffle if it is small enough.

    Falls back to :func:`salted_lookup_join`. ``lookup_df`` must be cheap to read twice.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, "left")
    return salted_lookup_join(rows, lookup_df, key, distinct_by)


def lookup_join_null_safe(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join like :func:`lookup_join`, but on multiple keys with null-safe equality.

    Expects both sides to be read from storage. Each is shuffled at most once and feeds directly
    into the join, so AQE can split the skewed partitions of ``rows``.
    """
    aliases = {name: f"_stored_{name}" for name in keys}
    table = lookup_df.withColumnsRenamed(aliases)
    condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    join_hint = "broadcast" if fits_broadcast(lookup_df) else "merge"
    return rows.join(table.hint(join_hint), condition, "left").drop(*aliases.values())


def join_all_matches(
    rows: DataFrame, matches: DataFrame, key: str, distinct_by: Sequence[str] = ()
) -> DataFrame:
    """Left join ``rows``, with a bounded row count per key, to ``matches``, which may be skewed.

    ``distinct_by`` optionally lists columns known to distinguish matches with the same key.
    """
    matches, rows = _salt_join_inputs(matches, rows, key, distinct_by)
    return _expand_counted_rows(
        rows.join(matches.selectExpr("*", "true AS _matched"), [key, "_salt"], "left")
        .where("_salts IS NULL OR _matched")
        .drop("_salt", "_salts", "_matched")
    )


def semi_join_null_safe(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``rows`` to ``keys`` on all columns of ``keys``, using null-safe equality.

    ``keys`` must be cheap to read twice. If small enough, it is broadcast to avoid a shuffle.
    """
    aliased = keys.selectExpr(*(f"{name} AS _wanted_{name}" for name in keys.columns))
    condition = F.expr(
        " AND ".join(f"{name} <=> _wanted_{name}" for name in keys.columns)
    )
    return rows.join(
        F.broadcast(aliased) if fits_broadcast(keys) else aliased,
        condition,
        "left_semi",
    )
