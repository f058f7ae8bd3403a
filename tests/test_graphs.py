"""Tests for the graph operators that group linked accounts and trace run chains."""

import random
from collections import Counter
from itertools import pairwise

from playtrail.operators.graphs import connected_components, trace_roots
from playtrail.plans.gamers import SHARED_ADDRESSES, group_linked_accounts
from tests.builders import collect_multiset, make_event, make_df, landed


def test_connected_components_of_long_chain_star_and_ring(spark):
    node_ids = list(range(600))
    random.Random(5).shuffle(node_ids)
    chain = node_ids[:100]
    star = node_ids[100:590]
    ring = node_ids[590:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*ring, ring[0], ring[1]]),
    ]
    assert collect_multiset(
        connected_components(make_df(spark, "node int, other int", edges))
    ) == Counter(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    )


def test_trace_roots_resolves_deep_wide_and_orphaned_trees_and_excludes_cycles(spark):
    chain = [(n, n - 1 if n else None) for n in range(40)]
    children = [(n, 39) for n in range(100, 200)]
    orphans = [(300, 999), (301, 300)]
    cycles = [(400, 400), (401, 402), (402, 403), (403, 401), (404, 403)]
    nodes = make_df(
        spark, "node long, parent long", chain + children + orphans + cycles
    )
    assert collect_multiset(trace_roots(nodes)) == Counter(
        [(n, 0, n) for n, _ in chain]
        + [(n, 0, 40) for n, _ in children]
        + [(300, 300, 0), (301, 300, 1)]
    )


def test_account_linking_ignores_shared_logins_gateways_and_invalid_ips(spark):
    logins_by_address = {
        "192.0.2.1": ["bob", "cy", "guest", None],
        "192.0.2.2": ["cy", ""],
        "192.0.2.3": ["guest", "dee", None],
        SHARED_ADDRESSES[0]: ["bob", "dee"],
        "unknown": ["bob", "eve"],
    }
    events = [
        make_event(login, address=address)
        for address, logins in logins_by_address.items()
        for login in logins
    ]
    assert collect_multiset(group_linked_accounts(landed(spark, events))) == Counter(
        [(name, "", 3) for name in ("", "bob", "cy")]
        + [(name, name, 1) for name in ("dee", "eve", "guest")]
    )
