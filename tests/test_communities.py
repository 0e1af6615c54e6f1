"""Communities by label propagation."""

from chatlens.operators.graph import label_propagation


def groups(labels):
    found = {}
    for node, label in labels.collect():
        found.setdefault(label, set()).add(node)
    return sorted(map(sorted, found.values()))


def test_two_unlinked_groups_are_two_communities(spark):
    # Chatters made up for the test: everyone in a group talks to everyone else there.
    edges = [(a, b, 1) for group in ("abcd", "wxyz") for a in group for b in group if a < b]
    df = spark.createDataFrame(edges, "a string, b string, w long")
    assert groups(label_propagation(df)) == [list("abcd"), list("wxyz")]


def test_comes_to_rest_on_a_graph_of_two_sides(spark):
    edges = [(f"u{u}", f"v{v}", 1 + (u * v) % 3) for u in range(12) for v in range(5) if (u + v) % 2 or u % 5 == v]
    labels = {r.node: r.label for r in label_propagation(spark.createDataFrame(edges, "a string, b string, w long")).collect()}
    votes = {}
    for a, b, w in edges:
        for x, y in ((a, b), (b, a)):
            own = votes.setdefault(x, {})
            own[labels[y]] = own.get(labels[y], 0) + w
    assert all(own.get(labels[node], 0) == max(own.values()) for node, own in votes.items())


def test_no_edges_no_communities(spark):
    assert label_propagation(spark.createDataFrame([], "a string, b string, w long")).count() == 0
