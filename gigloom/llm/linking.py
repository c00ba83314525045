"""Spanning links of dense groups: enough pairs to connect what a task found linked, never all of them."""

from __future__ import annotations

import numpy as np


def spanning_links(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` places, the smallest place connected with it through the pairs."""
    label = np.arange(n)
    while len(left):
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        while (new[new] != new).any():
            new = new[new]
        label = new[label]
        open_ = label[left] != label[right]
        left, right = left[open_], right[open_]
    return label
