"""Jobs that apply a corpus operator to a Parquet table of documents and write to a new directory.

Cleaning and mixing jobs also output documents, so they can be chained.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.llm.conversations import repair_conversations, explode_repaired_turns
from footfall.llm.decontamination import find_contamination
from footfall.llm.documents import filter_by_keys, replicate_rows
from footfall.llm.exact_dedup import DedupHistory, build_index, find_exact_duplicates
from footfall.llm.license_scan import find_licenses
from footfall.llm.line_dedup import remove_repeated_lines
from footfall.llm.mixing import mix_sources, get_mixed_rows
from footfall.llm.near_dedup import find_near_duplicates
from footfall.llm.packing import (
    SEQUENCE_TOKENS,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from footfall.llm.quality import score_quality
from footfall.llm.secret_scan import find_secrets
from footfall.llm.spelling import group_spelling_variants, extract_letter_runs
from footfall.llm.substring_dedup import remove_repeated_words
from footfall.llm.suffix_dedup import remove_repeated_bytes
from footfall.sources.sinks import write_table


def scan_secrets(
    spark: SparkSession,
    documents: str,
    output: str,
    min_length: int = 20,
    error_rate: float = 0.05,
) -> DataFrame:
    """Write the locations of credentials and random-looking tokens in each document."""
    return write_table(
        find_secrets(spark.read.parquet(documents), min_length, error_rate), output
    )


def scan_licenses(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Write each document's license notices and reuse restriction score."""
    return write_table(find_licenses(spark.read.parquet(documents)), output)


def filter_quality(
    spark: SparkSession,
    documents: str,
    output: str,
    threshold: float = 0.5,
    min_words: int = 50,
) -> DataFrame:
    """Keep documents whose probability of being good quality is at least ``threshold``."""
    docs = spark.read.parquet(documents)
    scores = score_quality(docs, threshold=threshold, min_words=min_words)
    return write_table(filter_by_keys(docs, scores.filter("kept")), output)


def index_archive(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Write the index in which ``drop-exact-copies`` looks up later deliveries."""
    return write_table(build_index(spark.read.parquet(documents)), output)


def drop_exact_copies(
    spark: SparkSession, documents: str, output: str, archive: str = "", index: str = ""
) -> DataFrame:
    """Deduplicate documents whose texts are identical, ignoring whitespace.

    Given an ``archive`` and its ``index``, also drop duplicates of archived documents.
    """
    if bool(archive) != bool(index):
        raise ValueError("give both an archive and its index, or neither")
    docs = spark.read.parquet(documents)
    history = (
        DedupHistory(spark.read.parquet(archive), spark.read.parquet(index))
        if archive
        else None
    )
    return write_table(
        replicate_rows(docs, find_exact_duplicates(docs, history), col("kept")), output
    )


def drop_near_copies(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    docs = spark.read.parquet(documents)
    groups = find_near_duplicates(docs, shingle_words, threshold)
    return write_table(replicate_rows(docs, groups, col("kept")), output)


def cut_repeated_lines(
    spark: SparkSession, documents: str, output: str, max_edits: int = 2
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and write each id with its cleaned text."""
    return write_table(
        remove_repeated_lines(spark.read.parquet(documents), max_edits), output
    )


def cut_repeated_words(
    spark: SparkSession, documents: str, output: str, window: int = 35, passes: int = 2
) -> DataFrame:
    """Remove duplicate spans of ``window`` words, and write each id with its cleaned text."""
    return write_table(
        remove_repeated_words(spark.read.parquet(documents), window, passes), output
    )


def cut_repeated_bytes(
    spark: SparkSession, documents: str, output: str, length: int = 400
) -> DataFrame:
    """Remove duplicate substrings of ``length`` bytes, and write each id with its cleaned text."""
    deduplicated = remove_repeated_bytes(spark.read.parquet(documents), length)
    return write_table(deduplicated.drop("kept"), output)


def drop_contaminated(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    window: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Drop documents that share ``window`` consecutive words with a benchmark item."""
    docs = spark.read.parquet(documents)
    benchmark_items = spark.read.parquet(benchmark)
    contamination = find_contamination(
        docs, benchmark_items, window, min(window, 3), containment
    )
    return write_table(filter_by_keys(docs, contamination.filter("n_hit = 0")), output)


def list_spellings(
    spark: SparkSession,
    documents: str,
    output: str,
    min_length: int = 7,
    ratio: int = 10,
) -> DataFrame:
    """Write each word with its canonical spelling, a much more frequent variant one edit away."""
    words = extract_letter_runs(spark.read.parquet(documents), min_length)
    return write_table(group_spelling_variants(words, min_length, ratio=ratio), output)


def repair_chats(spark: SparkSession, conversations: str, output: str) -> DataFrame:
    """Repair conversations so that user and assistant alternate, and write the resulting turns."""
    return write_table(
        explode_repaired_turns(repair_conversations(spark.read.parquet(conversations))),
        output,
    )


def mix(
    spark: SparkSession,
    documents: str,
    weights: str,
    output: str,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Sample documents so that each source's word count is proportional to its weight.

    ``weights`` is a JSON Lines path with ``source`` and ``weight`` fields. Sources without a
    weight are excluded.
    """
    docs = spark.read.parquet(documents)
    source_weights = spark.read.json(
        weights, "source string, weight double", mode="FAILFAST"
    )
    sampled = mix_sources(docs, source_weights, share, max_repeats, seed=seed)
    return write_table(get_mixed_rows(docs, sampled), output)


def pack(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str = "",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Write training sequences of at most ``capacity`` little-endian 32-bit token ids."""
    pieces = split_into_pieces(
        spark.read.parquet(documents), tokenizer, capacity, end_id
    )
    return write_table(assemble_sequences(pack_pieces(pieces, capacity)), output)


COMMANDS = (
    scan_secrets,
    scan_licenses,
    filter_quality,
    index_archive,
    drop_exact_copies,
    drop_near_copies,
    cut_repeated_lines,
    cut_repeated_words,
    cut_repeated_bytes,
    drop_contaminated,
    list_spellings,
    repair_chats,
    mix,
    pack,
)
