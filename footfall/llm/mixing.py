"""Weighted source mixing using Sainte-Lague apportionment of fixed-size word blocks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count_distinct,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    try_divide,
    xxhash64,
    zeroifnull,
)

from footfall.llm.documents import (
    DOC_KEY,
    materialize_with_cleanup,
    select_keyed_texts,
    replicate_rows,
    split_words,
)
from footfall.plans.joins import explode_range
from footfall.plans.ordering import (
    with_running_totals,
    with_group_row_number,
    with_row_number,
)
from footfall.plans.staging import materialize

# Wrap the source in a struct to get a null-safe join key.
_SOURCE_KEY_SQL = "struct(source) AS origin"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, repeating ``cycle`` in source code point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight_index = ((sources.position - 1) % len(cycle)).cast("int")
    return sources.select(
        "source", lit(list(map(float, cycle)))[weight_index].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Sample ``share`` times the corpus word count from the sources, in proportion to ``weights``.

    A source's target is capped at ``max_repeats`` times its size, and the excess is redistributed
    to the other sources by weight. The mix consists of blocks of ``block_words`` words, each
    allocated to the source with the highest quotient ``target / (2 * allocated blocks + 1)``. Only
    a source's last block is truncated to meet its target. Every ``shard_blocks`` blocks form a
    shard, so each shard has integer quotas close to the weights. The seed determines which
    documents make up a source's blocks and which block fills each slot.

    Returns ``(DOC_KEY, doc_id, source, size, source_size, target, taken, spans)`` for every row,
    with the source as part of the key. Each entry in ``spans`` assigns ``length`` words from offset
    ``start`` to a ``shard`` and ``block``; ``taken`` is their total length. Null or blank texts
    have size 0 and are not sampled, nor are sources without a positive weight. Null is a valid
    source, and duplicate rows are counted separately. Quotient ties are broken by source sort
    order. Results are deterministic.

    Long texts are read in full, other columns are ignored, and empty input returns no rows.
    """
    if share < 0 or min(max_repeats, block_words, shard_blocks) < 1:
        raise ValueError("share must not be negative, and the sizes must be positive")

    def build_mix() -> DataFrame:
        doc_sizes = materialize(
            select_keyed_texts(docs, "source").select(
                *DOC_KEY,
                "doc_id",
                expr(_SOURCE_KEY_SQL),
                size(split_words("text")).cast("bigint").alias("size"),
                monotonically_increasing_id().alias("row"),
            )
        )
        sources = _compute_source_targets(doc_sizes, weights, share, max_repeats)
        slots = _apportion_blocks(sources, block_words).selectExpr(
            "*", f"seat div {shard_blocks} shard"
        )
        spans = _assign_documents_to_blocks(
            doc_sizes, sources, slots, block_words, max_repeats, seed
        )
        return (
            doc_sizes.join(spans, "row", "left")
            .join(sources, "origin")
            .selectExpr(
                *DOC_KEY,
                "doc_id",
                "origin.source",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0) AS taken",
                "coalesce(spans, array()) AS spans",
            )
        )

    return materialize_with_cleanup(docs.sparkSession, build_mix)


def get_mixed_rows(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each row as many times as :func:`mix_sources` sampled it, rounded to an integer."""
    return replicate_rows(docs, mix, F.round(try_divide("taken", "size")), "source")


def compute_shard_quotas(mix: DataFrame) -> DataFrame:
    """Aggregate a :func:`mix_sources` result into ``(shard, source, n_blocks, n_words)``."""
    return (
        mix.select("source", inline("spans"))
        .groupBy("shard", "source")
        .agg(
            count_distinct("block").alias("n_blocks"), F.sum("length").alias("n_words")
        )
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Return materialized ``(origin, source_size, target, quota)``, with quotas in whole words.

    Sources saturate in ascending order of capacity per unit weight. For each source, assuming that
    all earlier sources are saturated gives a rate of words per unit weight for the remainder. The
    actual rate is the maximum of these rates.
    """
    weights = weights.groupBy(expr(_SOURCE_KEY_SQL)).agg(
        expr("double(max(weight)) AS weight")
    )
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(
            F.sum("size").alias("source_size"),
            (F.sum("size") * max_repeats).alias("capacity"),
        )
        .join(weights.filter("weight > 0"), "origin", "left")
    )
    n_words, total_weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    running_totals = with_running_totals(
        sources.filter("weight > 0"),
        [expr("capacity / weight"), "origin"],
        {"capacity_so_far": col("capacity"), "weight_so_far": col("weight")},
    )
    remaining_words = share * (n_words or 0) - expr("capacity_so_far - capacity")
    remaining_weight = lit(total_weight) - expr("weight_so_far - weight")
    rate = (
        running_totals.agg(
            F.max(try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )
    target = least(sources.capacity.cast("double"), zeroifnull("weight") * rate)
    target_columns = {"target": target, "quota": F.round(target).cast("bigint")}
    return materialize(sources.withColumns(target_columns).drop("weight", "capacity"))


def _apportion_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Return ``(origin, seat)``: each block's source and slot, numbered by descending quotient."""
    block_counts = sources.selectExpr(
        "origin", "target", f"(quota + {block_words - 1}) div {block_words} n_claims"
    )
    order = [expr("target / (2 * claim - 1)").desc(), asc_nulls_last("origin.source")]
    ranked = with_row_number(explode_range(block_counts, "n_claims", "claim"), order)
    return ranked.selectExpr("origin", "position - 1 AS seat")


def _assign_documents_to_blocks(
    doc_sizes: DataFrame,
    sources: DataFrame,
    slots: DataFrame,
    block_words: int,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    """Return ``(row, taken, spans)`` for the documents covered by the selected blocks.

    A source's documents are shuffled, concatenated ``max_repeats`` times and split into blocks, so
    no document repeats until all have been used. The leading blocks are then randomly assigned to
    the source's slots.
    """
    slot_order = [xxhash64(lit(seed), "seat"), "seat"]
    selected_blocks = with_group_row_number(slots, ["origin"], slot_order, "number")
    doc_order = [xxhash64(lit(seed), *DOC_KEY), "row"]
    doc_offsets = with_running_totals(
        doc_sizes.filter("size > 0"), doc_order, {"end": col("size")}, ["origin"]
    )
    start_offsets_sql = (
        f"sequence(end - size, {max_repeats} * source_size - 1, source_size)"
    )
    block_numbers_sql = f"sequence(first div {block_words} + 1, (first + size - 1) div {block_words} + 1)"
    block_end_sql = f"least(number * {block_words}, quota)"
    span = expr("struct(shard, seat AS block, start, length)")
    return (
        doc_offsets.join(sources, "origin")
        .withColumn("first", expr(f"explode({start_offsets_sql})"))
        .filter("first < quota")
        .withColumn("number", expr(f"explode({block_numbers_sql})"))
        .join(selected_blocks, ["origin", "number"])
        .withColumn("start", expr(f"greatest((number - 1) * {block_words} - first, 0)"))
        .withColumn("length", expr(f"least({block_end_sql} - first, size) - start"))
        .groupBy("row")
        .agg(
            F.sum("length").alias("taken"),
            sort_array(collect_list(span)).alias("spans"),
        )
    )
