"""Tests for duplicate record detection, using synthetic flights."""

import pytest

from offblock import partitions, workspace
from offblock.operators.quality import find_duplicate_groups
from tests import samples
from tests.compare import assert_rows
from tests.work import stages_run


def test_shuffles_full_rows_only_for_duplicate_candidates(spark):
    unique_flights = ({"distance": miles} for miles in range(1000, 3000))
    groups = find_duplicate_groups(samples.flights(spark, {}, {}, *unique_flights))
    with stages_run(spark) as stages:
        assert_rows(groups, [(1, 2, 2, "AA", "JFK", "CLE")])
    assert sum(stage.rows_shuffled for stage in stages) <= 2


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    # The hash skips nulls, so these two records collide.
    flights = samples.flights(spark, {"dep_time": None}, {"crs_dep_time": None})
    assert_rows(find_duplicate_groups(flights), [])


@pytest.mark.parametrize("broadcast_bytes", [0, workspace.MAX_BROADCAST_BYTES])
def test_task_count_scales_with_duplicate_groups(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(partitions, "MAX_TASK_ROWS", 10)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", broadcast_bytes)
    duplicate_pairs = ({"distance": i // 2} for i in range(170))
    groups = find_duplicate_groups(
        samples.flights(spark, *duplicate_pairs, *[{}] * 30).coalesce(1)
    )
    expected = [
        *((first_id, first_id + 1, 2) for first_id in range(1, 170, 2)),
        (171, 200, 30),
    ]
    with stages_run(spark) as stages:
        assert_rows(groups, [(*group, "AA", "JFK", "CLE") for group in expected])
    assert max(stage.num_tasks for stage in stages) >= 20
