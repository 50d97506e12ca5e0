"""Test the time and graph operators against brute-force results on small random inputs."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, least, lit, nullif, sort_array

from monthmill.operators import graphs
from monthmill.operators.lookback import add_lookback_features
from monthmill.operators.rows import latest_per_key
from monthmill.operators.sessions import sessionize
from monthmill.operators.skew import join_lookup, with_group_totals
from tests.compare import collect_sorted_rows

TICK = timedelta(microseconds=1)


@pytest.fixture(params=[1, 2])
def rng(request, configure):
    """Return a seeded RNG. The second seed disables broadcast joins to simulate large tables."""
    if request.param == 2:
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return random.Random(request.param)


def generate_timestamped_rows(rng, count, step):
    """Generate (id, entity, timestamp) rows on or next to multiples of ``step``, with nulls."""

    def random_timestamp():
        return (
            datetime(1969, 12, 31, 23)
            + rng.randrange(80) * step
            + rng.choice([-1, 0, 1]) * TICK
        )

    rows = [
        (i, rng.choice([1, 1, 1, 2, 3, None]), random_timestamp()) for i in range(count)
    ]
    return [*rows, (count, 1, None)]


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    rows = [
        (1, 1, 1, "old"),
        (1, 2, 1, "tied"),
        (1, 2, 2, None),
        (2, 1, 1, "a"),
        (2, 1, 1, "a"),
    ]
    df = spark.createDataFrame(rows, "key int, at int, id int, value string")
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["at", "id"])) == [
        rows[2],
        rows[3],
    ]


def test_group_totals_are_added_to_every_row(spark):
    df = spark.range(5000).withColumn("g", nullif(least("id", lit(3)), lit(0)))
    totals = with_group_totals(
        df, "g", "id", {"n": (F.sum, lit(1)), "top": (F.max, "id")}
    )
    actual = Counter(collect_sorted_rows(totals.select("g", "n", "top")))
    assert actual == {
        (None, None, None): 1,
        (1, 1, 1): 1,
        (2, 1, 2): 1,
        (3, 4997, 4999): 4997,
    }


def test_sessionize_matches_sequential_scan(spark, rng):
    max_gap = timedelta(minutes=30)
    events = generate_timestamped_rows(rng, 120, max_gap / 2)
    sessions = []
    for entity, event_ts in sorted(row[1:] for row in events if None not in row):
        if (
            sessions
            and sessions[-1][0] == entity
            and event_ts - sessions[-1][1][-1] <= max_gap
        ):
            sessions[-1][1].append(event_ts)
        else:
            sessions.append((entity, [event_ts]))
    df = spark.createDataFrame(events, "id int, who int, at timestamp_ntz")
    assert collect_sorted_rows(sessionize(df, "who", "at", max_gap)) == [
        (entity, times[0], times[-1], len(times), (times[-1] - times[0]) // TICK)
        for entity, times in sessions
    ]


@pytest.mark.parametrize("span", [timedelta(seconds=8), timedelta(days=7)])
def test_lookback_matches_range_join(spark, rng, span):
    anchors = generate_timestamped_rows(rng, 80, span / 4)
    events = generate_timestamped_rows(rng, 150, span / 4)
    expected = []
    for anchor_id, entity, end in anchors:
        entity_events = [
            (ts, i) for i, key, ts in events if key and ts and end and key == entity
        ]
        in_window = [(ts, i) for ts, i in entity_events if end - span <= ts < end]
        expected.append(
            (anchor_id, len(in_window), max(in_window)[1] if in_window else None)
        )
    result_df = add_lookback_features(
        spark.createDataFrame(anchors, "anchor int, who int, until timestamp_ntz"),
        spark.createDataFrame(
            events + events[:40], "id int, who int, at timestamp_ntz"
        ),
        entity="who",
        anchor_time="until",
        event_time="at",
        span=span,
    )
    assert (
        collect_sorted_rows(result_df.select("anchor", "n_events", "last_event.id"))
        == expected
    )


def shortest_path_lengths(neighbours, start):
    """Return the shortest path length (at least one hop) from ``start`` to each reachable node."""
    distances, queue = {}, [(start, 0)]
    for node, hops in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = hops + 1
            queue.append((neighbour, hops + 1))
    return distances


def build_adjacency_list(edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
    return neighbours


def test_trace_roots_matches_parent_traversal(spark, rng):
    ids = rng.sample(range(1000), 400)
    parents = {
        node: rng.choice([None, -1, node, *rng.choices(ids, k=30)]) for node in ids
    }
    parents |= dict(pairwise([*ids[:130], None])) | dict(
        pairwise([*ids[130:162], ids[130]])
    )

    def find_root(node):
        for depth in range(len(ids)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    nodes = spark.createDataFrame(parents.items(), "id int, up int")
    roots_df = graphs.trace_roots(nodes, "id", "up")
    assert collect_sorted_rows(roots_df.drop("up")) == [
        (node, *find_root(node)) for node in sorted(ids)
    ]


def test_connected_components_match_bfs(spark, rng):
    edges = [
        *pairwise(range(200)),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    neighbours = build_adjacency_list(
        (a, b) for a, b in [*edges, *map(reversed, edges)] if a != b
    )
    labels = graphs.connected_components(spark.createDataFrame(edges, "a long, b long"))
    components = (
        labels.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    expected = {
        tuple(sorted(shortest_path_lengths(neighbours, node)))
        for node in list(neighbours)
    }
    assert sorted(tuple(nodes) for _, nodes in components) == sorted(expected)


def test_reachable_pairs_and_dependency_depths_match_brute_force(spark, rng):
    # In the dense subgraph every pair is one hop apart, while the longest path has 24 hops.
    edges = [(a, b) for a in range(25) for b in range(a)]
    edges += [(rng.randrange(30, 70), rng.randrange(20, 70)) for _ in range(45)]
    edges += [(80, 80), (81, 82), (82, 81), (83, 82), (83, 3)]
    neighbours = build_adjacency_list(edges)
    distances = {
        node: shortest_path_lengths(neighbours, node) for node in sorted(neighbours)
    }
    depths = defaultdict(int)
    for _ in distances:
        depths |= {
            node: 1 + max(depths[n] for n in neighbours[node]) for node in distances
        }
    cycle_nodes = {node for node in distances if node in distances[node]}

    edges_df = spark.createDataFrame([*edges, (1, None)], "a int, b int")
    assert collect_sorted_rows(graphs.reachable_pairs(edges_df)) == [
        (node, *pair) for node in distances for pair in sorted(distances[node].items())
    ]
    assert collect_sorted_rows(graphs.compute_dependency_depths(edges_df)) == [
        (
            node,
            len(reachable.keys() - {node}),
            None if cycle_nodes & reachable.keys() else depths[node],
        )
        for node, reachable in distances.items()
    ]


def test_salted_lookup_supports_struct_join_key(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(30).selectExpr("id", "named_struct('n', least(id, 2)) AS key")
    lookup = spark.range(1, 3).selectExpr("named_struct('n', id) AS key")
    assert [
        row.id for row in join_lookup(df, lookup, "key", "id", "anti").collect()
    ] == [0]
    assert join_lookup(df, lookup, "key", "id").count() == 29
