"""Standard corpus queries, each running one operator on a folder's full ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, crc32, sha2, size, transform

from footfall.llm.decontamination import find_contamination
from footfall.llm.documents import split_words
from footfall.llm.exact_dedup import find_exact_duplicates
from footfall.llm.license_scan import find_licenses
from footfall.llm.line_dedup import remove_repeated_lines
from footfall.llm.mixing import assign_cyclic_weights, mix_sources
from footfall.llm.near_dedup import find_near_duplicates
from footfall.llm.packing import split_into_pieces, pack_pieces
from footfall.llm.quality import score_quality
from footfall.llm.secret_scan import SECRET_PATTERNS, RANDOM_TOKEN_KIND, find_secrets
from footfall.llm.substring_dedup import remove_repeated_words
from footfall.llm.suffix_dedup import remove_repeated_bytes
from footfall.sources.readers import table_path

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)
# Notices whose counts and positions are reported separately by the license scan.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def load_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind, digest of pattern matches, and all spans."""
    secrets_df = find_secrets(load_documents(spark, folder))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("bigint")

    pattern_spans = F.filter("spans", lambda span: span.kind != RANDOM_TOKEN_KIND)
    return secrets_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in SECRET_PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(secrets_df.spans).alias("spans"),
        count_spans(RANDOM_TOKEN_KIND).alias("n_random"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics, keep flag and probability of being good."""
    return score_quality(load_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.round("probability", 9).alias("probability"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report and remove each document's duplicate lines, up to an edit distance of two."""
    return remove_repeated_lines(load_documents(spark, folder))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return each document's counts, text and digest."""
    return remove_repeated_bytes(load_documents(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "text",
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the copy kept among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(load_documents(spark, folder)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's source target and word contribution to a corpus-sized mix."""
    docs = load_documents(spark, folder)
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixed_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, at 0.85 similarity on three-word shingles."""
    groups = find_near_duplicates(
        load_documents(spark, folder), shingle_words=3, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept", "group_size")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base notice positions, license labels and restrictiveness score."""
    licenses_df = find_licenses(load_documents(spark, folder))
    base_matches = F.filter("matches", lambda match: match.phrase.isin(*BASE_PHRASES))
    return licenses_df.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(flatten(base.labels))), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's token ID checksum and position in a 2,048-token sequence."""
    pieces = split_into_pieces(load_documents(spark, folder))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows and hash the remaining words."""
    remaining_text = array_join(split_words("text"), " ")
    return remove_repeated_words(load_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram word overlap with ``benchmark`` and the items matched."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    return find_contamination(load_documents(spark, folder), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
