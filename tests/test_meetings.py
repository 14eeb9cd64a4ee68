"""Tests of blockwise set-overlap counting against an all-pairs comparison."""

from random import Random

import pytest

from footfall.operators import meetings
from footfall.operators.similarity import top_n_by_overlap, top_n_by_jaccard
from footfall.plans import grouping
from tests.support import assert_rows_equal

SETS_SCHEMA = "key string, member string"


def test_hot_and_regular_keys_get_unique_group_ids(table, monkeypatch):
    monkeypatch.setattr(grouping, "HOT_ROWS", 10)
    rows = [(f"k{size}", f"m{n}") for size in (1, 2, 3, 20, 30) for n in range(size)]
    groups_df = grouping.build_numbered_groups(
        table(rows * 2, SETS_SCHEMA), ["key"], "member", min_size=2
    )
    assert_rows_equal(
        groups_df.drop("number"),
        [(key, int(key[1:]), member) for key, member in rows[1:]],
    )
    id_key_pairs = groups_df.select("number", "key").distinct().collect()
    assert len(id_key_pairs) == len(dict(id_key_pairs)) == 4
