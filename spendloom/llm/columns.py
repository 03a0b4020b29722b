"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ("doc", "variant")
_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def document_key() -> list[Column]:
    """Return the non-null composite key (``doc``, ``variant``) that identifies and sorts documents.

    Documents sort by ``doc_id`` with nulls last, then by a hash of the text. Rows with the same id
    and text are treated as one document.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias("doc"),
        F.xxhash64(text_or_empty()).alias("variant"),
    ]


def columns_except(df: DataFrame, exclude: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` not in ``exclude`` (case-insensitive), to avoid name clashes."""
    excluded_names = {name.lower() for name in exclude}
    escaped_names = (
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in excluded_names
    )
    return [F.col(f"`{name}`") for name in escaped_names]


def pack_columns(df: DataFrame, exclude: Iterable[str]) -> Column:
    """Pack :func:`columns_except` into a ``row`` struct to avoid clashes with temporary columns."""
    return F.struct(*columns_except(df, exclude)).alias("row")


def packed(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's inputs, preserving all source columns in an ``original`` struct."""
    return documents.select(
        "doc_id", "text", *extra_columns, F.struct("*").alias("original")
    )


def unpack_original(df: DataFrame) -> DataFrame:
    return df.select("original.*")


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns, evaluating it once per row regardless of downstream filters."""
    return F.inline(F.array(struct))
