"""Communities of weighted graphs: planted groups, graphs without any, and greedy merging as a measure."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from storelens.operators import communities, spread
from storelens.operators.communities import find_communities
from storelens.plans import affinity
from storelens.sources import load_store


def modularity(edges, group):
    total = sum(w for _, _, w in edges)
    inside = sum(w for a, b, w in edges if group[a] == group[b])
    degree = Counter()
    for a, b, w in edges:
        degree[group[a]] += w
        degree[group[b]] += w
    return inside / total - sum((d / (2 * total)) ** 2 for d in degree.values())


def greedy(nodes, edges):
    """Merge the two groups that raise modularity most until no merger does."""
    total, link, degree, group = sum(w for _, _, w in edges), defaultdict(int), Counter(), {n: n for n in nodes}
    for a, b, w in edges:
        link[min(a, b), max(a, b)] += w
        degree[a] += w
        degree[b] += w
    while link:
        (a, b), w = max(link.items(), key=lambda e: 2 * total * e[1] - degree[e[0][0]] * degree[e[0][1]])
        if 2 * total * w <= degree[a] * degree[b]:
            break
        merged = defaultdict(int)
        for (x, y), v in link.items():
            x, y = (a if x == b else x), (a if y == b else y)
            if x != y:
                merged[min(x, y), max(x, y)] += v
        link, degree[a] = merged, degree[a] + degree.pop(b)
        group = {n: a if g == b else g for n, g in group.items()}
    return group


def found(spark, nodes, edges):
    ids = spark.createDataFrame([(n,) for n in nodes], "id long")
    return dict(map(tuple, find_communities(ids, spark.createDataFrame(edges, "src long, dst long, weight long")).collect()))


def test_planted_groups_are_found_and_lone_nodes_stay_alone(spark):
    groups = [range(1, 7), range(11, 17), range(21, 27)]
    edges = [(a, b, 5) for g in groups for a, b in combinations(g, 2)] + [(6, 11, 1), (16, 21, 1), (26, 1, 1)]
    want = {n: g[0] for g in groups for n in g} | {99: 99}
    assert found(spark, list(want), edges) == want
    assert found(spark, reversed(want), [(b, a, w) for a, b, w in reversed(edges)]) == want


def test_graphs_without_groups(spark):
    assert found(spark, [1, 2, 3], list((a, b, 1) for a, b in combinations([1, 2, 3], 2))) == {1: 1, 2: 1, 3: 1}
    assert found(spark, [4, 5], []) == {4: 4, 5: 5}
    assert found(spark, [], []) == {}


def test_artist_groups_are_about_as_good_as_greedy_merging(spark, sf001):
    store = load_store(spark, sf001)
    edges = [tuple(r) for r in affinity.artist_copurchase_edges(store).collect()]
    rows = affinity.artist_communities(store).collect()
    group = {r.artist_id: r.community_id for r in rows}
    assert modularity(edges, group) >= 0.7 * modularity(edges, greedy(group, edges))
    assert all(r.community_size == Counter(group.values())[r.community_id] for r in rows)
    assert all(c == min(a for a in group if group[a] == c) for c in set(group.values()))


def test_links_of_large_graphs(spark, monkeypatch):
    """Links are dealt out by their number, and the communities stay the same."""
    edges = [(1, 2, 5), (1, 3, 5), (2, 3, 5), (4, 5, 5), (4, 6, 5), (5, 6, 5), (3, 4, 1)]
    ids = spark.range(1, 7)
    links = spark.createDataFrame(edges, "src long, dst long, weight long")
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(spread, "SMALL_TABLE", 4)
    parts, settle = [], communities._settle
    monkeypatch.setattr(communities, "_settle", lambda held, *rest: parts.append(held.rdd.getNumPartitions()) or settle(held, *rest))
    assert dict(map(tuple, find_communities(ids, links).collect())) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4}
    # Seven links in both directions, and each of six nodes with itself.
    assert parts[0] == (2 * 7 + 6) // 2
