"""Test helpers for building synthetic corpora and edge-case inputs."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
# Names that operators use for output or intermediate columns, plus two that need quoting.
CLASHING_COLUMNS = (
    """row doc variant node host path rule slot shard count copy first draw rate SCORE
    predicted features probability kept removed token_ids lang_pred component digest vector original
    a.b back`tick""".split()
)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame of ID, text, language and source, padded with nulls."""
    return create_df(
        spark, DOCUMENT_SCHEMA, [(*row, None, None)[:4] for row in rows]
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def assert_extra_columns_preserved(
    result_df: DataFrame, replaced_columns: Sequence[str]
) -> None:
    """Assert that each extra column appears exactly once and the replaced columns come last."""
    names = [name.lower() for name in result_df.columns]
    assert len(set(names)) == len(names) and {
        name.lower() for name in CLASHING_COLUMNS
    } <= set(names)
    assert result_df.columns[len(names) - len(replaced_columns) :] == list(
        replaced_columns
    )


def random_words(
    rng: Random, count: int, alphabet: str = "abcdefghijklmnoprstu"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(rng: Random, count: int, alphabet: str = "abcdefghijklmnoprstu") -> str:
    return " ".join(random_words(rng, count, alphabet))


def load_sample_texts(folder: str) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
