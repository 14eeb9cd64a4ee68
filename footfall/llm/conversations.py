"""Repair conversations so that user and assistant turns alternate after an optional system prompt.

Spark sorts and validates the turns; only one letter per turn is passed to :mod:`.alignment`. A
conversation too large for one row is split into *segments*. Each segment's optimal repair is
computed for every pair of grammar states, and a tree aggregation of these transitions selects its
entry and exit states, so the result does not depend on the segment boundaries.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    call_function,
    col,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from footfall.llm.alignment import (
    END,
    START,
    UNUSABLE,
    Aligner,
    Transition,
    chain_transitions,
    get_repaired_turns,
)
from footfall.llm.arrays import ColumnBatch, map_bounded_batches
from footfall.llm.documents import materialize_with_cleanup
from footfall.plans.joins import repartition_across_cores
from footfall.plans.ordering import with_running_totals
from footfall.plans.staging import materialize

# Target segment size. Each turn counts as its text size plus TURN_BYTES of overhead.
SEGMENT_BYTES = 4 << 20
TURN_BYTES = 4 << 10
# Maximum number of children per node in a conversation's aggregation tree.
FAN_IN = 1024

FAULTS = ["blank", "duplicate", "truncated"]
FIGURES = ["gaps", *FAULTS, "illegal", "cost"]

# Wrap the id in a struct to make the join key null-safe.
_CONVERSATION = "struct(conv_id) AS conversation"
_ORDER = ["turn", "role", "text"]
_SEGMENT = ["conversation", "segment"]
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_MOVES = (
    "array<struct<entry: int, exit: int, cost: bigint, rank: int, states: array<int>>>"
)
_REPAIR = "struct<cost: bigint, audit: string, turns: array<struct<number: int, role: string>>>"


def repair_conversations(turns_df: DataFrame) -> DataFrame:
    """Apply the minimum-cost repair to each conversation in ``(conv_id, turn, role, text)``.

    Rows are ordered by ``turn`` (nulls first), then by role and text. Each row is flagged with the
    first fault that applies: ``blank`` (only whitespace), ``duplicate`` (same role and text as an
    earlier row) or ``truncated`` (not ending in one of ``.!?``). Roles are identified by their first
    letter. Keeping a row costs 0, changing its role to user or assistant 2, deleting it 3, and
    inserting an empty turn 2. Blank and duplicate rows are deleted, and retaining a truncated row
    adds 1. Ties are broken by the sort order of ``audit``, which lists the initial of each edit.

    Returns ``(conv_id, segment, is_whole, gaps, blank, duplicate, truncated, illegal, cost, audit,
    turns)``. Each conversation is one row with ``is_whole`` set or, if very large, one row per
    increasing ``segment`` with additive metrics. ``gaps`` counts skipped turn numbers, capped at the
    maximum long, and ``illegal`` counts adjacent turns with an invalid role order. ``turns`` is the
    repaired list of ``(turn, role, text)``, where ``turn`` is null for inserted turns.

    A null role or text is treated as empty, and a null ``conv_id`` is a valid id. Repeated rows
    count as duplicates. Long texts are processed in full, extra columns are ignored, and empty
    input produces no rows.
    """
    spark = turns_df.sparkSession
    rows = turns_df.selectExpr(
        _CONVERSATION,
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    sizes_df = rows.groupBy("conversation").agg(F.sum(_turn_size_bytes()).alias("size"))
    large_keys_df = materialize_with_cleanup(
        spark, lambda: sizes_df.where(f"size > {SEGMENT_BYTES}").select("conversation")
    )
    if large_keys_df.isEmpty():
        return _repair_small_conversations(rows)
    large_repaired_df = materialize_with_cleanup(
        spark,
        lambda: _repair_large_conversations(
            rows.join(large_keys_df, "conversation", "semi")
        ),
    )
    return _repair_small_conversations(
        rows.join(large_keys_df, "conversation", "anti")
    ).unionByName(large_repaired_df)


def explode_repaired_turns(repaired_df: DataFrame) -> DataFrame:
    """Explode :func:`repair_conversations` into ``(conv_id, turn, role, text)``, renumbered from 0."""
    segments = repaired_df.selectExpr(_CONVERSATION, "segment", "is_whole", "turns")
    turn_counts = {"end": size("turns").cast("bigint")}
    whole_df = segments.where("is_whole").withColumns(turn_counts)
    segmented_df = with_running_totals(
        segments.where("NOT is_whole"), ["segment"], turn_counts, ["conversation"]
    )
    return (
        whole_df.unionByName(segmented_df)
        .selectExpr("conversation.*", "end - size(turns) AS first", "posexplode(turns)")
        .selectExpr("conv_id", "first + pos AS turn", "col.role", "col.text")
    )


def build_repair_report(repaired_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return ``(conv_id, *FIGURES, audit, repaired_sha256)`` per ``conv_id`` in ``expected_df``.

    The digest is computed over the repaired turns formatted as ``role:text`` lines. A conversation
    with no input rows gets zero metrics, an empty audit and the digest of the empty string.
    """
    lines_expr = (
        "array_join(transform(turns, turn -> concat(turn.role, ':', turn.text)), '\\n')"
    )
    serialized_df = repaired_df.selectExpr(_CONVERSATION, "*", f"{lines_expr} AS lines")
    whole_df = serialized_df.where("is_whole").withColumn("digest", sha2("lines", 256))
    segmented_df = serialized_df.where("NOT is_whole")
    totals_df = segmented_df.groupBy("conversation").agg(
        *(_saturating_sum(name).alias(name) for name in FIGURES),
        F.expr("listagg(audit) WITHIN GROUP (ORDER BY segment) AS audit"),
    )
    large_df = totals_df.join(_compute_digests(segmented_df), "conversation")
    return (
        expected_df.selectExpr(_CONVERSATION)
        .distinct()
        .join(whole_df.select(large_df.columns).union(large_df), "conversation", "left")
        .selectExpr(
            "conversation.conv_id",
            *(f"coalesce({name}, 0) AS {name}" for name in FIGURES),
            "coalesce(audit, '') AS audit",
            "coalesce(digest, sha2('', 256)) AS repaired_sha256",
        )
    )


def _repair_small_conversations(rows: DataFrame) -> DataFrame:
    """Repair conversations known to fit in one segment, using a single shuffle."""
    turn_window = Window.partitionBy("conversation").orderBy(_ORDER)
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "position"
    )
    numbered = (
        repartition_across_cores(rows, "conversation")
        .withColumns(
            {
                "segment": F.expr("0L"),
                "position": row_number().over(turn_window),
                "previous": lag(struct("turn", "role")).over(turn_window),
            }
        )
        .withColumn("is_repeat", row_number().over(duplicate_window) > 1)
    )
    return _apply_repairs(
        _with_start_end_states(_collect_segments(numbered)), is_whole=True
    )


def _repair_large_conversations(rows: DataFrame) -> DataFrame:
    """Repair conversations of any size without collecting more than one segment into a row."""
    rows = materialize(rows.withColumn("copy", monotonically_increasing_id()))
    total_exprs = {"position": lit(1), "end": _turn_size_bytes()}
    ordered_df = materialize(
        with_running_totals(rows, [*_ORDER, "copy"], total_exprs, ["conversation"])
    )
    join_keys = ["conversation", "position"]
    first_occurrences_df = ordered_df.groupBy(
        "conversation", "role", sha2("text", 256)
    ).agg(F.min("position").alias("position"), lit(False).alias("is_repeat"))
    previous_df = ordered_df.selectExpr(
        join_keys[0], "position + 1 AS position", "struct(turn, role) previous"
    )
    numbered = (
        ordered_df.join(
            first_occurrences_df.select(*join_keys, "is_repeat"), join_keys, "left"
        )
        .fillna(True, ["is_repeat"])
        .join(previous_df, join_keys, "left")
        .withColumn(
            "segment",
            call_function("div", col("end") - _turn_size_bytes(), lit(SEGMENT_BYTES)),
        )
    )
    segments = materialize(
        _collect_segments(repartition_across_cores(numbered, *_SEGMENT))
    )
    patterns_df = repartition_across_cores(
        segments.select(*_SEGMENT, "pattern"), *_SEGMENT
    )
    transitions_df = map_bounded_batches(
        patterns_df,
        _compute_segment_transitions,
        _build_transition_schema(patterns_df, *_SEGMENT),
        by="pattern",
    )
    with_states_df = repartition_across_cores(segments, *_SEGMENT).join(
        _select_boundary_states(transitions_df), _SEGMENT
    )
    return _apply_repairs(with_states_df, is_whole=False)


def _collect_segments(numbered: DataFrame) -> DataFrame:
    """Aggregate turns into one row per segment with its metrics, sorted ``rows`` and ``pattern``."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault_expr = """CASE WHEN last = '' THEN 'blank'
                    WHEN is_repeat THEN 'duplicate'
                    WHEN last NOT IN ('.', '!', '?') THEN 'truncated' END"""
    role_initial = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
    letter_expr = f"""CASE WHEN fault IS NULL THEN {role_initial}
                      WHEN fault = 'truncated' THEN upper({role_initial})
                      ELSE '{UNUSABLE}' END"""
    gap_expr = "greatest(cast(turn AS decimal(20, 0)) - previous.turn - 1, 0)"
    is_illegal = (
        "concat(left(previous.role, 1), left(role, 1)) NOT IN ('su', 'ua', 'au')"
    )
    row_expr = f"struct(position, {letter_expr} AS letter, turn, role, text)"
    return (
        numbered.withColumn("last", last_char)
        .withColumn("fault", F.expr(fault_expr))
        .groupBy(_SEGMENT)
        .agg(
            _saturating_sum(gap_expr).alias("gaps"),
            *(F.expr(f"count_if(fault = '{name}') AS {name}") for name in FAULTS),
            F.expr(f"count_if({is_illegal}) AS illegal"),
            F.expr(f"sort_array(collect_list({row_expr})) AS rows"),
        )
        .withColumn("pattern", array_join("rows.letter", ""))
    )


def _select_boundary_states(transitions_df: DataFrame) -> DataFrame:
    """Select the optimal ``entry`` and ``exit`` state for each ``(conversation, segment, moves)``."""
    grouped_df = (
        transitions_df.groupBy("conversation", F.expr(f"segment div {FAN_IN} AS node"))
        .agg(F.expr("sort_array(collect_list(struct(segment, moves))) AS parts"))
        .selectExpr(
            "conversation",
            "node AS segment",
            "parts.segment AS members",
            "parts.moves AS parts",
            f"size(parts) * {TURN_BYTES} AS weight",
        )
    )
    schema = _build_transition_schema(grouped_df, *_SEGMENT, "members")
    nodes = materialize(
        map_bounded_batches(grouped_df, _chain_segment_transitions, schema, by="weight")
    )
    if nodes.where("segment > 0").isEmpty():
        with_states_df = _with_start_end_states(nodes)
    else:
        node_transitions = transform(
            "moves", lambda m: m.withField("states", array(m.entry, m.exit))
        )
        with_states_df = nodes.join(
            _select_boundary_states(nodes.withColumn("moves", node_transitions)),
            _SEGMENT,
        )
    states_expr = (
        "filter(moves, move -> move.entry = entry AND move.exit = exit)[0].states"
    )
    members_expr = (
        "transform(members, (member, n) -> struct(member, states[n], states[n + 1]))"
    )
    return with_states_df.withColumn("states", F.expr(states_expr)).selectExpr(
        "conversation", f"inline({members_expr}) AS (segment, entry, exit)"
    )


def _apply_repairs(segments: DataFrame, is_whole: bool) -> DataFrame:
    result_type = DataType.fromDDL(_REPAIR)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def repair(
        patterns: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        aligner, repairs = Aligner(), []
        for pattern, entry, exit in zip(
            *(column.to_pylist() for column in (patterns, entry_states, exit_states))
        ):
            cost, audit = aligner.cheapest(pattern, entry, exit)
            repairs.append((cost, audit, get_repaired_turns(pattern, audit, entry)))
        return pa.array(repairs, arrow_type)

    turn_expr = """struct(get(rows, made.number).turn AS turn,
                     coalesce(made.role, get(rows, made.number).role) AS role,
                     coalesce(get(rows, made.number).text, '') AS text)"""
    return segments.withColumn("repair", repair("pattern", "entry", "exit")).selectExpr(
        "conversation.conv_id",
        "segment",
        f"{is_whole} AS is_whole",
        *FIGURES[:-1],
        "repair.cost",
        "repair.audit",
        f"transform(repair.turns, made -> {turn_expr}) AS turns",
    )


def _compute_digests(segmented_df: DataFrame) -> DataFrame:
    """Return ``(conversation, digest)``. SHA-256 is sequential, so segments are streamed in order."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for conversation, segments in groupby(rows, itemgetter(0)):
            digest, separator = hashlib.sha256(), b""
            for lines in filter(None, (lines.as_py() for _, lines in segments)):
                digest.update(separator + lines)
                separator = b"\n"
            columns = {
                "conversation": pa.repeat(conversation, 1),
                "digest": [digest.hexdigest()],
            }
            yield pa.record_batch(columns)

    ordered_df = repartition_across_cores(
        segmented_df, "conversation"
    ).sortWithinPartitions(_SEGMENT)
    schema = segmented_df.selectExpr("conversation", "string(NULL) AS digest").schema
    return ordered_df.selectExpr("conversation", "binary(lines)").mapInArrow(
        hash_partition, schema
    )


def _compute_segment_transitions(segments: pa.RecordBatch) -> ColumnBatch:
    return {
        "moves": [
            Aligner().moves(pattern) for pattern in segments["pattern"].to_pylist()
        ]
    }


def _chain_segment_transitions(nodes: pa.RecordBatch) -> ColumnBatch:
    return {
        "moves": [
            chain_transitions(
                [Transition(**fields) for fields in transitions]
                for transitions in children
            )
            for children in nodes["parts"].to_pylist()
        ]
    }


def _build_transition_schema(rows: DataFrame, *col_names: str) -> str:
    """Build a DDL schema from the given columns of ``rows``, followed by ``moves``."""
    return ", ".join(
        [*map(" ".join, rows.select(*col_names).dtypes), f"moves {_MOVES}"]
    )


def _with_start_end_states(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"entry": lit(START), "exit": lit(END)})


def _turn_size_bytes() -> Column:
    return octet_length("text").cast("bigint") + TURN_BYTES


def _saturating_sum(expr: str) -> Column:
    return F.expr(f"bigint(least(sum(cast({expr} AS decimal(22, 0))), {2**63 - 1}))")
