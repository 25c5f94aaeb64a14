"""Reference implementation of connected components using union-find."""


def min_component_ids(ids, edges):
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    parent = list(range(len(ids)))

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for src, dst in edges:
        parent[find_root(src)] = find_root(dst)
    min_ids = {}
    for node, row_id in enumerate(ids):
        if row_id is not None:
            min_ids[find_root(node)] = min(row_id, min_ids.get(find_root(node), row_id))
    return [min_ids.get(find_root(node)) for node in range(len(ids))]
