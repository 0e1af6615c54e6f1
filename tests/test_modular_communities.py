"""Communities by modularity, in graphs made up for the test."""

from chatlens.operators.communities import communities


def groups(labels):
    found = {}
    for node, label in labels.collect():
        found.setdefault(label, set()).add(node)
    return sorted(map(sorted, found.values()))


def modularity(edges, labels):
    total = 2 * sum(w for _, _, w in edges)
    weight, inside = {}, 0
    for a, b, w in edges:
        inside += 2 * w * (labels[a] == labels[b])
        for node in (a, b):
            weight[labels[node]] = weight.get(labels[node], 0) + w
    return inside / total - sum((k / total) ** 2 for k in weight.values())


def test_two_unlinked_groups_are_two_communities(spark):
    edges = [(a, b, 1) for group in ("abcd", "wxyz") for a in group for b in group if a < b]
    df = spark.createDataFrame(edges, "a string, b string, w long")
    assert groups(communities(df)) == [list("abcd"), list("wxyz")]


def test_busy_hubs_do_not_join_planted_groups(spark):
    # Four groups of ten share a video each and talk among themselves; all watch two busy videos.
    people = [[f"g{g}p{k}" for k in range(10)] for g in range(4)]
    edges = [(p, f"own{g}", 3) for g, group in enumerate(people) for p in group]
    edges += [(group[k], group[(k + step) % 10], 2) for group in people for k in range(10) for step in (1, 3)]
    edges += [(p, hub, 1) for group in people for p in group for hub in ("busy1", "busy2")]
    labels = dict(communities(spark.createDataFrame(edges, "a string, b string, w long")).collect())
    assert len({labels[p] for group in people for p in group}) == 4
    assert all(len({labels[p] for p in group}) == 1 for group in people)


def test_comes_to_rest_on_a_graph_of_two_sides(spark):
    edges = [(f"u{u}", f"v{v}", 1 + (u * v) % 3) for u in range(12) for v in range(5) if (u + v) % 2 or u % 5 == v]
    labels = dict(communities(spark.createDataFrame(edges, "a string, b string, w long")).collect())
    assert labels.keys() == {node for a, b, _ in edges for node in (a, b)}
    one, alone = dict.fromkeys(labels, 0), {node: node for node in labels}
    assert modularity(edges, labels) > max(modularity(edges, one), modularity(edges, alone)) + 0.05


def test_no_edges_no_communities(spark):
    assert communities(spark.createDataFrame([], "a string, b string, w long")).count() == 0
