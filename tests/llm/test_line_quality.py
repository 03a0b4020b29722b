"""Tests for the line quality rules against hand-computed cases and the reference SQL."""

from random import Random

import duckdb
import pyarrow as pa

from spendloom.definitions import build_relation_sql
from spendloom.llm import queries
from spendloom.llm.line_quality import (
    COUNT_COLUMNS,
    QualityThresholds,
    apply_quality_verdicts,
    evaluate_quality,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, assert_same_table


def assert_query_matches_sql(spark, data_dir: str) -> None:
    with duckdb.connect() as conn:
        conn.register(
            "documents", queries.read_table(spark, data_dir, "documents").toArrow()
        )
        expected = pa.table(
            conn.sql(build_relation_sql("line_quality_verdicts")).arrow()
        )
    assert_same_table(queries.line_quality_verdicts(spark, data_dir), expected)


def test_counts_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "😀#\xa0x <b>\x0b|": (3, 8, 4, 0, 0),
        "a b c\n\nq a b\nc\n\nc\nc\r": (9, 9, 0, 1, 6),
    }
    result_df = evaluate_quality(make_documents(spark, enumerate(expected))).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(
        result_df, [(n, *counts) for n, counts in enumerate(expected.values())]
    )


def test_removes_frequent_lines_per_host_and_rejects_mostly_boilerplate_documents(
    spark,
):
    rows = [
        (1, "one two three\n\nPage 1 of 9\nfour", None, "shop"),
        (2, "five six seven\npage  22 OF 9", None, "shop"),
        (3, "page 3 of 9\neight nine ten eleven twelve", None, "shop"),
        (4, "page 4 of 9", None, None),
        (4, "page 4 of 9", None, None),
        (5, "page 5 of 9", None, None),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    verdicts_df = evaluate_quality(
        docs_df, QualityThresholds(min_words=1, min_line_limit=2)
    )
    filtered_df = apply_quality_verdicts(docs_df, verdicts_df)
    assert_extra_columns_preserved(filtered_df, ())
    expected = [(1, "one two three\n\nfour"), (3, "eight nine ten eleven twelve")]
    assert_same_rows(
        filtered_df.select("doc_id", "text"), expected + [row[:2] for row in rows[3:]]
    )


def test_edge_cases_with_host_and_line_skew_match_sql(
    spark, tmp_path, nothing_is_small
):
    rng = Random(1)
    common_lines = [random_text(rng, count) for count in (5, 25, 50)]

    def make_text() -> str:
        doc_lines = [random_text(rng, rng.randint(0, 30), "ab") for _ in range(3)]
        return "\n".join(
            [
                common_lines[0],
                *rng.choices(doc_lines + common_lines, k=rng.randint(0, 6)),
            ]
        )

    hosts = ["hot"] * 5 + [None, "", "small"]
    ids = [rng.choice([n, n, 7, None]) for n in range(900)]
    rows = [(doc_id, make_text(), None, rng.choice(hosts)) for doc_id in ids]
    rows += [*rows[:50], (1, None), (2, ""), (3, random_text(rng, 80_000, "ab"))]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_query_matches_sql(spark, str(tmp_path))


def test_empty_table(spark):
    assert evaluate_quality(make_documents(spark, [])).collect() == []


def test_query_on_sample_data(spark, sample):
    assert_query_matches_sql(spark, sample)
