"""Brute-force reference implementations of the graph algorithms."""


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    ]


def reference_page_rank(edges, iterations):
    nodes = {node for source, target, _ in edges for node in (source, target)}
    dangling_nodes = nodes - {source for source, *_ in edges}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in dangling_nodes) / len(nodes)
        )
        for source, target, weight in edges:
            contributions[target] += weight * scores[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return scores
