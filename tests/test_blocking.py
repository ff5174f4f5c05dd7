"""Test blocking chains, incidents and connected components against brute-force implementations."""

import random
from datetime import timedelta
from itertools import combinations

import pytest

from fleetvitals.operators import blocking
from fleetvitals.operators.components import connected_components
from tests import rows
from tests.support import at, values


def components_of(edges) -> list[set]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def trace_blocking_chain(blockers: dict, session: int) -> tuple:
    visited, current = [], session
    while current in blockers and current not in visited:
        visited.append(current)
        current = blockers[current]
    if current not in blockers:
        return current, len(visited), "chain"
    return None, None, "cycle" if current == session else "behind_cycle"


@pytest.mark.parametrize("max_walked", [256, 20], ids=["walked", "walked_and_doubled"])
def test_chains_and_cycles_match_brute_force(frame, max_walked):
    rng = random.Random(2)
    graphs = [
        {session: session + 1 for session in range(70)},
        {session: (session + 1) % 32 for session in range(32)},
        {session: session + 1 for session in range(140)} | {140: 138},
        *(
            {s: rng.randrange(size + 3) for s in range(size)}
            for size in [2, 5, 9, 25, 40] * 4
        ),
    ]
    graphs = [
        {session: blocker for session, blocker in graph.items() if session != blocker}
        for graph in graphs
    ]
    requests = [
        rows.request("12:00:12", s, b, server_id=i)
        for i, graph in enumerate(graphs)
        for s, b in graph.items()
    ]
    chains_df = blocking.blocking_chains(
        frame("request_samples", requests + requests[::3]), max_walked
    )
    expected = sorted(
        (i, s, b, *trace_blocking_chain(graph, s))
        for i, graph in enumerate(graphs)
        for s, b in graph.items()
    )
    assert values(chains_df.drop("snapshot_time")) == expected


def test_chain_uses_first_request_blocked_by_another_session(frame):
    requests = [
        rows.request("12:00:12", 60, blocker, request_id=i)
        for i, blocker in enumerate([None, 60, 72, 71])
    ]
    requests_df = frame("request_samples", requests)
    chains_df = blocking.blocking_chains(requests_df)
    assert values(chains_df, "session_id", "head_session_id") == [(60, 72)]
    head_blockers_df = blocking.head_blockers(
        chains_df, requests_df, frame("session_samples", [])
    )
    assert values(
        head_blockers_df, "login_name", "sleeping_samples", "victim_samples"
    ) == [("(unknown)", 1, 1)]


def test_incidents_match_brute_force(frame):
    rng = random.Random(4)
    times = [
        at("23:30:00") + timedelta(seconds=75 * step, milliseconds=step % 7 == 0)
        for step in range(60)
    ]
    blockers = {
        (server, time, rng.randrange(51, 63)): rng.randrange(51, 63)
        for server in (1, 2)
        for time in times * 2
        if rng.random() < 0.6
    }
    requests = [
        rows.request(time, s, b, server_id=server)
        for (server, time, s), b in blockers.items()
    ]
    blocking_edges = [
        (node, (*node[:2], blocker))
        for node, blocker in blockers.items()
        if node[2] != blocker
    ]
    nodes = {node for edge in blocking_edges for node in edge}
    temporal_edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if a[::2] == b[::2] and abs(a[1] - b[1]) <= timedelta(seconds=150)
    ]
    expected = sorted(
        (
            *min(component),
            max(component)[1],
            len({node[2] for node in component}),
            sum(blocked in component for blocked, _ in blocking_edges),
        )
        for component in components_of(blocking_edges + temporal_edges)
    )
    assert (
        values(blocking.blocking_incidents(frame("request_samples", requests * 2)))
        == expected
    )


@pytest.mark.parametrize(
    "max_local_edges", [0, 1_000_000], ids=["by_joins", "finished_in_a_task"]
)
def test_finds_components_spanning_multiple_batches(frame, max_local_edges):
    rng = random.Random(6)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 480)),
        (900, 900),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    edges_df = frame(
        "src bigint, dst bigint", [{"src": a, "dst": b} for a, b in edges]
    ).repartition(4)
    expected = sorted(
        (node, min(component))
        for component in components_of(edges)
        for node in component
    )
    assert values(connected_components(edges_df, max_local_edges)) == expected
