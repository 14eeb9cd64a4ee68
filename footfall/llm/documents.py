"""Document keys, and helpers that join per-document results back to the source rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    struct,
    to_json,
    xxhash64,
)

from footfall.plans.ordering import top_per_group
from footfall.plans.staging import materialize_alone
from footfall.session import SKEW_SPARK_CONF, temporary_settings

# Ids may be null or duplicated, so documents are keyed by hashes of both the id and the text.
DOC_KEY = ["id_key", "text_key"]
DOC_KEY_SCHEMA = "id_key bigint, text_key bigint"

# Words are delimited by ASCII whitespace only.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MATERIALIZE_SETTINGS = {
    **SKEW_SPARK_CONF,
    # Every step writes its result to a table, so its shuffle files are not needed afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit("")).alias("text")


def split_words(text: Column | str) -> Column:
    """Split a text column into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def build_key_columns(*extra_cols: str) -> list[Column]:
    """Build the :data:`DOC_KEY` columns, including ``extra_cols`` in the ``text_key`` hash."""
    return [
        xxhash64(col("doc_id").cast("bigint")).alias("id_key"),
        xxhash64(text_or_empty(), *extra_cols).alias("text_key"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(id_key, text_key, doc_id, text, *extra_cols)`` for every row."""
    return docs.select(
        *build_key_columns(*extra_cols),
        col("doc_id").cast("bigint"),
        text_or_empty(),
        *extra_cols
    )


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``build`` and materialize its result in the shared directory.

    Intermediate tables and shuffle files are deleted, leaving only the result on disk.
    """
    with temporary_settings(spark, _MATERIALIZE_SETTINGS):
        return materialize_alone(spark, build)


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key appears in ``keys``, preserving all columns."""
    return (
        _to_keyed_struct(docs)
        .join(keys.select(DOC_KEY), DOC_KEY, "semi")
        .select("row.*")
    )


def replicate_rows(
    docs: DataFrame, selection: DataFrame, n_copies: Column, *extra_cols: str
) -> DataFrame:
    """Replicate each document by the sum of ``n_copies`` over its rows in ``selection``.

    Rows of ``docs`` that share a key are first deduplicated deterministically.
    """
    copy_counts = selection.groupBy(DOC_KEY).agg(
        F.sum(n_copies.cast("int")).cast("int").alias("copies")
    )
    return (
        top_per_group(
            _to_keyed_struct(docs, *extra_cols),
            DOC_KEY,
            [to_json(col("row").dropFields("text"))],
            1,
        )
        .join(copy_counts.filter("copies > 0"), DOC_KEY)
        .select("row", expr("explode(sequence(1, copies))"))
        .select("row.*")
    )


def _to_keyed_struct(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the key columns and nest the original row in a struct to avoid name collisions."""
    return docs.select(*build_key_columns(*extra_cols), struct("*").alias("row"))
