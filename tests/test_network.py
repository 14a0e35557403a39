"""Test the graph algorithms against single-machine reference implementations."""

import pytest

from offblock.operators import network
from offblock.plans import network as jobs
from tests import brute_force
from tests.compare import assert_rows
from tests.samples import flights


def make_legs_df(spark, *routes):
    return flights(
        spark, *({"origin": a, "dest": b, "dep_delay": d} for a, b, d in routes)
    )


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_centrality_matches_page_rank(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = brute_force.read(data_dir)
    delayed = rows[(rows.label == 1) & (rows.origin != rows.dest)]
    expected = [
        (
            code,
            int((delayed.dest == code).sum()),
            int((delayed.origin == code).sum()),
            float(rank),
        )
        for code, rank in brute_force.page_rank(rows).items()
    ]
    assert_rows(jobs.airport_delay_centrality(spark, data_dir), expected)


def test_centrality_is_uniform_without_delays(spark, empty_data):
    ranks = network.compute_delay_centrality(
        make_legs_df(spark, ("A", "B", 0), ("C", "C", 99)), iterations=3
    )
    assert_rows(ranks, [(code, 0, 0, 1 / 3) for code in "ABC"])
    assert jobs.airport_delay_centrality(spark, empty_data).isEmpty()


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_least_delay_paths_are_shortest_and_trace_back_to_source(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = brute_force.read(data_dir)
    edge_costs = (
        rows.dep_delay.clip(lower=0).groupby([rows.origin, rows.dest]).mean().to_dict()
    )
    min_costs = brute_force.shortest_paths(edge_costs, "JFK")
    paths = {
        row.airport_code: row
        for row in jobs.least_delay_paths(spark, data_dir).collect()
    }
    assert set(paths) == {*rows.origin, *rows.dest}
    for code, path in paths.items():
        if code not in min_costs:
            assert path[1:] == (None, None)
            continue
        leg_costs = []
        while (previous := paths[code].prev_airport) is not None and len(
            leg_costs
        ) < len(paths):
            leg_costs.append(edge_costs[previous, code])
            code = previous
        assert code == "JFK"
        assert path.total_delay == pytest.approx(min_costs[path.airport_code])
        assert path.total_delay == pytest.approx(sum(leg_costs))


def test_zero_cost_edges_do_not_create_path_cycles(spark):
    routes = make_legs_df(
        spark,
        ("S", "B", 5),
        ("B", "A", -9),
        ("A", "B", 0),
        ("A", "S", 0),
        ("X", "S", 1),
    )
    expected = [("S", 0.0, None), ("B", 5.0, "S"), ("A", 5.0, "B"), ("X", None, None)]
    assert_rows(network.find_least_delay_paths(routes, "S"), expected)


def test_all_airports_are_unreachable_from_unknown_source(spark):
    paths = network.find_least_delay_paths(make_legs_df(spark, ("A", "B", 1)), "S")
    assert_rows(paths, [("A", None, None), ("B", None, None)])


def test_long_chains_are_fully_traversed(spark):
    codes = [f"A{number:02d}" for number in range(23)]
    chain = make_legs_df(
        spark, *((a, b, 20) for a, b in zip(codes, codes[1:], strict=False))
    )
    pairs = [(i, j) for i in range(len(codes)) for j in range(i + 1, len(codes))]
    expected = [(codes[i], codes[j], j - i, codes[i + 1]) for i, j in pairs]
    assert_rows(network.find_fewest_legs(chain), expected)
    assert_rows(
        network.find_delayed_route_clusters(chain),
        [(2007, 1, c, "A00", 23) for c in codes],
    )
