"""Quality filters for repetition within a document and boilerplate lines across a host's documents.

Menus, footers and notices recur in many documents from the same host. Normalised lines are hashed,
their document frequency is counted per host, and lines above the host's threshold are removed.
A document that loses too many words this way is rejected. Computing the verdicts shuffles only
hashes and counts, and everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.columns import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    array_sum,
    pack_columns,
    document_key,
    expand_struct,
    evaluate_once,
    text_or_empty,
    words,
)
from spendloom.operators.joins import lookup_join
from spendloom.storage.scratch import scratch_table

SYMBOL_PATTERN = "[#*$%&|<>]"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PAGE_KEY_COLUMNS = (*DOCUMENT_KEY, "host")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing lines and rejecting documents.

    A line's maximum document frequency is ``line_share`` of its host's document count, clamped
    between ``min_line_limit`` and ``max_line_limit``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_share: float = 0.01
    min_line_limit: int = 3
    max_line_limit: int = 100
    max_removed_percent: int = 50


def evaluate_quality(
    documents: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return a verdict per row of ``documents`` (``doc_id``, ``text``, and ``source`` as the host).

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` cover the whole text.
    - ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
      ``n_repeat_words`` counts the words covered by repeated trigrams.
    - ``base_failed`` is true if the text is too short or too repetitive.
    - ``removed_lines`` holds the zero-based indices of lines too frequent on the host, and
      ``n_removed_words`` their word count. Matching ignores case, numeric values and spacing.
    - ``kept`` is true if the text passed the base checks and did not lose too many words.
    - ``doc``, ``variant`` and ``host`` form the join key used by :func:`apply_quality_verdicts`.

    A null text has no words and fails. Null hosts are grouped together. Rows with the same id and
    text count as one document, and each gets the verdict. A count equal to its threshold passes.
    Empty input returns an empty result.
    """
    profile = expand_struct(evaluate_once(text_or_empty(), _profile_text))
    profiles = scratch_table(documents.select("doc_id", *_page_key(), profile))
    lines = profiles.select(*_PAGE_KEY_COLUMNS, F.inline("lines"))
    lines = lines.withColumn("line", F.xxhash64("host", "hash"))
    frequent_lines = scratch_table(_find_frequent_lines(lines, profiles, thresholds))
    removed_lines = (
        lookup_join(
            lines, frequent_lines, "line", distinct_by=[*DOCUMENT_KEY, "number"]
        )
        .where("is_frequent")
        .groupBy(*_PAGE_KEY_COLUMNS)
        .agg(F.expr("sort_array(collect_set(struct(number, n_words))) AS removed"))
    )
    is_repetitive = f"100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words"
    exceeds_removal_limit = (
        f"100 * n_removed_words > {thresholds.max_removed_percent} * n_words"
    )
    return (
        profiles.drop("lines")
        .join(removed_lines, list(_PAGE_KEY_COLUMNS), "left")
        .select(
            "doc_id",
            *COUNT_COLUMNS,
            F.expr(
                f"n_words < {thresholds.min_words} OR {is_repetitive} AS base_failed"
            ),
            F.expr("nvl(removed.number, array()) AS removed_lines"),
            F.zeroifnull(array_sum(F.col("removed.n_words"))).alias("n_removed_words"),
            *_PAGE_KEY_COLUMNS,
        )
        .withColumn("kept", F.expr(f"NOT (base_failed OR {exceeds_removal_limit})"))
    )


def apply_quality_verdicts(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with boilerplate removed from ``text``."""
    kept_verdicts = (
        verdicts.where("kept")
        .select(*_PAGE_KEY_COLUMNS, "removed_lines")
        .dropDuplicates(list(_PAGE_KEY_COLUMNS))
    )

    def strip_removed_lines(lines: Column) -> Column:
        kept_line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(kept_line_numbers, lambda number: lines[number]), "\n"
        )

    cleaned_text = evaluate_once(
        F.split(F.coalesce("row.text", F.lit("")), "\n"), strip_removed_lines
    )
    return (
        documents.select(pack_columns(documents, ()), *_page_key())
        .join(kept_verdicts, list(_PAGE_KEY_COLUMNS))
        .select(F.col("row").withField("text", cleaned_text).alias("row"))
        .select("row.*")
    )


def _page_key() -> list[Column]:
    return [*document_key(), F.xxhash64("source").alias("host")]


def _find_frequent_lines(
    lines: DataFrame, profiles: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return lines above their host's threshold. The distinct count avoids skew from hot lines."""
    n_documents = F.count_distinct(*DOCUMENT_KEY)
    line_limit = F.least(
        n_documents * thresholds.line_share, F.lit(thresholds.max_line_limit)
    )
    host_limits = profiles.groupBy("host").agg(line_limit.alias("line_limit"))
    line_counts = (
        lines.groupBy("host", "line")
        .agg(n_documents.alias("n_documents"))
        .where(F.col("n_documents") > thresholds.min_line_limit)
    )
    return (
        lookup_join(
            line_counts, scratch_table(host_limits), "host", distinct_by=["line"]
        )
        .where("n_documents > line_limit")
        .selectExpr("line", "true AS is_frequent")
    )


def _profile_text(text: Column) -> Column:
    """Return a struct of text-level counts and ``lines``: each line's number, hash and word count."""

    def profile_lines(lines: Column) -> Column:
        return evaluate_once(
            F.transform(lines, words),
            lambda line_words: build_profile(lines, line_words),
        )

    def build_profile(lines: Column, line_words: Column) -> Column:
        all_words = F.flatten(line_words)
        lines_with_words = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
        counts = (
            F.size(all_words),
            F.length(F.concat_ws("", all_words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines_with_words) - F.size(F.array_distinct(lines_with_words)),
            evaluate_once(
                F.transform(all_words, lambda word: F.xxhash64(word)),
                _count_repeated_words,
            ),
        )
        line_profiles = F.filter(
            F.transform(line_words, _profile_line), lambda line: line["n_words"] > 0
        )
        count_fields = (
            count.cast("long").alias(name) for name, count in zip(COUNT_COLUMNS, counts)
        )
        return F.struct(*count_fields, line_profiles.alias("lines"))

    return evaluate_once(F.split(text, "\n"), profile_lines)


def _profile_line(line_words: Column, number: Column) -> Column:
    normalised = F.regexp_replace(F.lower(F.concat_ws(" ", line_words)), "[0-9]+", "0")
    return F.struct(
        number.alias("number"),
        F.xxhash64(normalised).alias("hash"),
        F.size(line_words).alias("n_words"),
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes equal trigrams adjacent."""

    def build_trigram(first_hash: Column, start: Column) -> Column:
        trigram_hash = F.xxhash64(first_hash, hashes[start + 1], hashes[start + 2])
        return F.struct(trigram_hash.alias("identity"), start.alias("start"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def get_word_positions(index: Column) -> Column:
            return F.sequence(
                sorted_trigrams[index]["start"], sorted_trigrams[index]["start"] + 2
            )

        repeat_indices = F.filter(
            F.sequence(F.lit(1), F.size(sorted_trigrams) - 1),
            lambda i: sorted_trigrams[i]["identity"]
            == sorted_trigrams[i - 1]["identity"],
        )
        positions = F.transform(
            repeat_indices,
            lambda i: F.concat(get_word_positions(i - 1), get_word_positions(i)),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    trigrams = F.transform(F.slice(hashes, 1, F.size(hashes) - 2), build_trigram)
    return F.when(
        F.size(hashes) > 3, evaluate_once(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)
