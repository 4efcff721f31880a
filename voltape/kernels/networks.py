"""Connected components and flow tracing on an hourly graph of zero-indexed price areas."""

import numpy as np


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        endpoint_labels = np.stack([labels[src], labels[dst]])
        np.minimum.at(labels, endpoint_labels.max(axis=0), endpoint_labels.min(axis=0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def imports_by_origin(
    n_nodes: int, src: np.ndarray, dst: np.ndarray, flow: np.ndarray
) -> np.ndarray:
    """Return a matrix of net imports by importing node (row) and originating exporter (column).

    Assumes positive flows and proportional sharing at every node.
    """
    inflow = np.bincount(dst, flow, n_nodes)
    net_export = np.bincount(src, flow, n_nodes) - inflow
    supply = np.maximum(net_export, 0)
    demand = np.maximum(-net_export, 0)

    # Exclude cycles unreachable from a net exporter, which would make the system singular.
    reachable = supply > 0
    while (frontier := reachable[src] & ~reachable[dst]).any():
        reachable[dst[frontier]] = True

    mixing_matrix = np.diag(np.where(reachable, supply + inflow, 1.0))
    np.subtract.at(mixing_matrix, (dst, src), np.where(reachable[src], flow, 0.0))
    return demand[:, None] * np.linalg.solve(mixing_matrix, np.diag(supply))
