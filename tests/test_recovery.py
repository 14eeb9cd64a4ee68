"""Tests that jobs return the same rows after losing shuffle output, as happens on executor loss."""

import pytest
from tests.support import assert_rows_equal, simulate_shuffle_loss


def test_shuffle_loss_triggers_recomputation(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(10).mapInArrow(count_rows, "id bigint").repartition("id")
    expected = df.collect()
    assert_rows_equal(df, expected)
    assert rows_read.value == 10
    simulate_shuffle_loss(spark)
    assert_rows_equal(df, expected)
    assert rows_read.value == 20
