"""Tests for materialization, skew-resistant joins and distributed ordering."""

import re
from contextlib import ExitStack
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from footfall.plans import joins
from footfall.plans.ordering import with_running_totals, top_per_group, with_row_number
from footfall.plans.staging import (
    materialize,
    scratch_scope,
    get_staging_folder,
    make_iteration_materializer,
)
from footfall.session import temporary_settings
from footfall.sources.files import SharedPath
from tests.support import assert_rows_equal, get_final_plan

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_fake_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_staging_folder_uses_configured_checkpoint_dir():
    assert (
        get_staging_folder(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )


def test_staging_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_staging_folder(make_fake_session("yarn", None))


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = materialize(spark.range(3)).inputFiles()[0]
    assert not SharedPath(spark, scoped_path).exists()
    assert outer_df.count() == 3


def test_iteration_materializer_deletes_previous_table(spark):
    materialize_iteration = make_iteration_materializer(spark)
    first_df = materialize_iteration(lambda: spark.range(3))
    path = first_df.inputFiles()[0]
    assert (
        materialize_iteration(lambda: materialize(first_df).filter("id > 0")).count()
        == 2
    )
    assert not SharedPath(spark, path).exists()


def test_temporary_settings_preserve_explicit_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.limit.scaleUpFactor"
    with temporary_settings(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None


def test_temporary_settings_persist_until_last_context_exits(spark):
    conf_key = "spark.sql.limit.scaleUpFactor"
    with ExitStack() as outer_stack:
        outer_stack.enter_context(temporary_settings(spark, {conf_key: "3"}))
        with temporary_settings(spark, {conf_key: "3"}):
            outer_stack.close()
            assert spark.conf.get(conf_key, None) == "3"
    assert spark.conf.get(conf_key, None) is None


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings(NO_COALESCE_CONF)
    numbered_df = with_row_number(spark.range(100), [desc("id")])
    assert len(numbered_df.inputFiles()) > 1
    assert_rows_equal(numbered_df, [(n, 100 - n) for n in range(100)])


def test_running_totals_accumulate_across_partitions(spark, settings):
    settings(NO_COALESCE_CONF)
    df = spark.range(100).selectExpr("IF(id < 70, 0, id DIV 3) AS team", "id")
    teams = [
        range(70),
        range(70, 72),
        *(range(n, min(n + 3, 100)) for n in range(72, 100, 3)),
    ]
    totals_df = with_running_totals(df, ["id"], {"total": col("id")}, by=["team"])
    assert_rows_equal(
        totals_df.drop("team"),
        [row for team in teams for row in zip(team, accumulate(team))],
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS team", "id"), ["team"], ["id"], 2
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_final_plan(top_df))


def test_join_aggregate_allows_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(50_000).selectExpr(
        "IF(id % 20 > 0, 0, id) AS key", "hash(id) AS payload"
    )
    joined_df = joins.join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert "skew=true" in get_final_plan(joined_df.selectExpr("sum(payload + count)"))


def test_tiled_join_distributes_large_group_and_emits_each_pair_once(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 5)
    df = spark.range(60).selectExpr(
        "int(id DIV 59) AS key", "IF(id < 59, 59, 1) AS size", "id"
    )
    pairs_df = joins.tiled_join(
        df, df.withColumnRenamed("id", "other"), ["key"], "size", "other"
    )
    matches = pairs_df.select("id", "other", spark_partition_id()).collect()
    expected = [(left, right) for left in range(59) for right in range(59)]
    assert_rows_equal([row[:2] for row in matches], [*expected, (59, 59)])
    assert len({row[2] for row in matches}) > 4


def test_explode_range_handles_large_and_empty_ranges(table):
    exploded_df = joins.explode_range(
        table([("a", 25_000), ("b", 0)], "key string, n int"), "n", "place"
    )
    summary_df = exploded_df.selectExpr(
        "count(*)", "count(DISTINCT place)", "min(place)", "max(place)"
    )
    assert_rows_equal(summary_df, [(25_000, 25_000, 1, 25_000)])
