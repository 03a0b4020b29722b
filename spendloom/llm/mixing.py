"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each document's copy count
is drawn from a Poisson distribution with that mean. The draw evaluates the inverse CDF at a hash
of the document, so the mix is deterministic across reruns and task retries.
"""

from collections.abc import Mapping
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.columns import pack_columns, evaluate_once, text_or_empty
from spendloom.operators.joins import lookup_join
from spendloom.session import get_shuffle_partitions
from spendloom.storage.scratch import scratch_table

RESULT_COLUMNS = ("copy", "shuffle_key")
# Maximum copies of a document per task; larger counts are distributed across tasks first.
COPIES_PER_TASK = 64


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return ``n_bytes``, ``target_share`` and the sampling ``rate`` for each ``source``.

    The target size is ``epochs`` times the corpus size in bytes, counting one terminator byte per
    text. ``weights`` are normalised to sum to 1 over the sources present, and unlisted sources get
    0. If omitted, each source is weighted by its size to the power ``1 / temperature``, which
    favours small sources. Null is treated as a regular source.
    """
    values = [epochs, *(weights or {}).values()]
    if temperature <= 0 or not all(isfinite(value) and value >= 0 for value in values):
        raise ValueError(
            "temperature must be positive, and no weight or epochs negative"
        )
    weight = (
        F.pow("n_bytes", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    source_sizes = scratch_table(
        documents.groupBy(F.col("source").cast("string").alias("source"))
        .agg(F.sum(F.octet_length(text_or_empty()).cast("long") + 1).alias("n_bytes"))
        .withColumn("weight", weight)
    )
    total_bytes, total_weight = source_sizes.agg(
        F.sum("n_bytes"), F.sum("weight")
    ).first()
    share = F.col("weight") / (total_weight or 1)
    rate = share * float(epochs * (total_bytes or 0)) / F.col("n_bytes")
    return source_sizes.select(
        "source", "n_bytes", share.alias("target_share"), rate.alias("rate")
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        F.lit(list(named_weights.values())).cast("array<double>"),
    )
    source_weight = F.zeroifnull(F.try_element_at(weight_map, "source"))
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        source_weight
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Only counts within nine standard deviations of the mean, plus a margin, are summed; the tail
    mass is below double precision. Probabilities are computed relative to the first term, which
    avoids underflow for large means.
    """
    min_count = F.greatest(F.floor(mean - 9 * F.sqrt(mean)), F.lit(0))
    counts = F.sequence(min_count, F.ceil(mean + 9 * F.sqrt(mean)) + 12)

    def build_state(term: Column, total: Column, n_passed: Column) -> Column:
        return F.struct(
            term.alias("term"), total.alias("total"), n_passed.alias("passed")
        )

    def accumulate_cdf(cutoff: Column) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            total = acc["total"] + acc["term"]
            n_passed = acc["passed"] + (total <= cutoff).cast("int")
            return build_state(acc["term"] * mean / (count + 1), total, n_passed)

        return F.aggregate(
            counts, build_state(F.lit(1.0), F.lit(0.0), F.lit(0)), add_term
        )

    return (
        min_count
        + evaluate_once(
            probability * accumulate_cdf(F.lit(0.0))["total"], accumulate_cdf
        )["passed"]
    )


def resample_and_shuffle(
    documents: DataFrame, rates: DataFrame, seed: int = 0
) -> DataFrame:
    """Resample ``documents`` (``doc_id``, ``text``, ``source``) into a global random order.

    ``rates`` has one ``rate`` per ``source``, as returned by :func:`compute_sampling_rates`; other
    sources are dropped. Rows keep their columns and gain a zero-based ``copy`` index and the
    ``shuffle_key`` they are sorted by. Null ids and null or empty texts are sampled normally.
    Duplicate rows are each replicated the same number of times. Empty input returns an empty mix.
    """
    # JSON encoding makes the join key null-safe and keeps null distinct from every named source.
    source_key = F.to_json(F.array(F.col("source").cast("string"))).alias("source")
    hashed_rows = documents.select(
        pack_columns(documents, RESULT_COLUMNS),
        source_key,
        F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("draw"),
    )
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / float(2**52)
    copies = poisson_quantile(F.zeroifnull("rate"), uniform)
    copy_ranges = lookup_join(
        hashed_rows, rates.select(source_key, "rate"), "source", distinct_by=["draw"]
    ).select("row", "draw", F.inline(evaluate_once(copies, _split_copy_ranges)))
    if not rates.where(F.col("rate") > COPIES_PER_TASK).isEmpty():
        copy_ranges = copy_ranges.repartition(
            get_shuffle_partitions(documents.sparkSession), "draw", "first"
        )
    return (
        copy_ranges.select(
            "row", "draw", F.explode(F.sequence("first", "last")).alias("copy")
        )
        .select("row.*", "copy", F.xxhash64("draw", "copy").alias("shuffle_key"))
        .orderBy("shuffle_key")
    )


def _split_copy_ranges(copies: Column) -> Column:
    """Split the copy indices below ``copies`` into inclusive ranges from ``first`` to ``last``."""

    def build_range(first: Column) -> Column:
        last = F.least(first + COPIES_PER_TASK, copies) - 1
        return F.struct(first.alias("first"), last.alias("last"))

    range_starts = F.sequence(F.lit(0), copies - 1, F.lit(COPIES_PER_TASK))
    return F.when(copies > 0, F.transform(range_starts, build_range))
