"""Tests for tracking community IDs and lifecycle events across snapshots."""

from footfall.queries.graph import community_tracking
from tests.support import get_data_folder


def test_every_active_community_is_tracked_across_sample_snapshots(spark):
    events = community_tracking(spark, get_data_folder("sf0.001")).collect()
    active_ids = set()
    for delivery in range(9):
        event_by_id = {
            row.community_id: row.event for row in events if row.delivery == delivery
        }
        assert {
            community_id
            for community_id, event in event_by_id.items()
            if event not in ("birth", "split")
        } == active_ids
        active_ids = {
            community_id
            for community_id, event in event_by_id.items()
            if event != "end"
        }
    assert active_ids
