"""Pipeline that turns raw documents into packed training sequences.

Run as ``python corpus_pipeline.py TABLES OUTPUT``. Each stage reads the previous stage's output,
and its result is materialized to shared storage before the next stage starts.

Every stage accepts nulls in any column, texts of any length, duplicate rows and empty input, and
uses its operator's tie-breaking rules. All but the last preserve every input column.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from footfall.llm.documents import (
    materialize_with_cleanup,
    filter_by_keys,
    replicate_rows,
)
from footfall.llm.exact_dedup import find_exact_duplicates
from footfall.llm.mixing import assign_cyclic_weights, mix_sources, get_mixed_rows
from footfall.llm.near_dedup import find_near_duplicates
from footfall.llm.packing import split_into_pieces, pack_pieces
from footfall.llm.quality import score_quality
from footfall.llm.queries import SOURCE_WEIGHTS, load_documents
from footfall.plans.staging import scratch_scope
from footfall.session import build_session
from footfall.sources.files import SharedPath


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows that pass the quality rules, dropping null and empty texts."""
    return filter_by_keys(docs, score_quality(docs).filter("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Fully identical rows are deduplicated too.

    Null, empty and blank texts are treated as equal.
    """
    return replicate_rows(docs, find_exact_duplicates(docs), col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (similarity threshold 0.8 on five-word shingles).

    Texts without words never match, so all null, empty and blank texts are retained.
    """
    return replicate_rows(docs, find_near_duplicates(docs), col("kept"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each row zero to three times.

    Texts are never split, so the document at each source's cutoff is rounded to a whole copy. Texts
    without words are never sampled, and a null source is treated like any other source.
    """
    return get_mixed_rows(
        docs, mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into pieces, each with a checksum and a position in a sequence.

    A null or empty text yields one piece containing only the end-of-document token.
    """
    packed = pack_pieces(split_into_pieces(docs)).withColumn("ids_crc32", crc32("ids"))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all :data:`STAGES` to the ``documents`` table in ``sf_dir``."""

    def apply_stages() -> DataFrame:
        *upstream_stages, final_stage = (stage for _, stage in STAGES)
        docs = load_documents(spark, sf_dir)
        for stage in upstream_stages:
            docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_with_cleanup(spark, apply_stages)


def main() -> None:
    """Run the pipeline and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("tables", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    if SharedPath(spark, args.output).exists():
        parser.error(f"output {args.output} exists already")
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
