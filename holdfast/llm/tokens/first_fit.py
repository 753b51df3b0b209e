"""First-fit bin packing in O(n log n) (Johnson, 1974)."""

from __future__ import annotations


class TournamentTree:
    """A tree with equal-capacity bins as leaves. Each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it. Return the bin index and the item's offset in that bin."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(f"No bin has room for an item of size {size}.")
        while node < self._leaves:
            node = 2 * node if remaining[2 * node] >= size else 2 * node + 1
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement
