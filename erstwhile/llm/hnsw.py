"""A hierarchical navigable small-world (HNSW) graph over a bounded set of vectors.

Based on Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs" (2018). Searches and insertions run in batches so that
the work is vectorized.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from erstwhile.llm.arrays import lengths_to_offsets, offsets_to_row_indices, run_offsets

NO_NODE = -1

_INSERT_BATCH_ELEMENTS = 1 << 14
_MAX_GROWTH_RATIO = 0.125


@dataclass(frozen=True)
class HnswGraph:
    """HNSW graph with flat adjacency lists in ``neighbours``, each starting at ``offsets[node]``.

    A node has ``2 * degree`` slots for the bottom layer, then ``degree`` for each higher layer it
    belongs to. Empty slots hold ``NO_NODE``. Node 0 is in every layer and is the entry point.
    """

    vectors: np.ndarray
    offsets: np.ndarray
    neighbours: np.ndarray
    degree: int

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build a graph from distinct, randomly ordered vectors; earlier ones get higher levels."""
        num_nodes = len(vectors)
        levels = (
            np.log(num_nodes / (np.arange(num_nodes) + 0.5)) / np.log(degree)
        ).astype(int)
        offsets = lengths_to_offsets((levels + 2) * degree)
        graph = cls(vectors, offsets, np.full(offsets[-1], NO_NODE, np.int32), degree)
        num_inserted = 1
        while num_inserted < num_nodes:
            # Nodes in a batch cannot link to each other, so keep it small relative to the graph.
            batch_size = min(
                max(int(num_inserted * _MAX_GROWTH_RATIO), 1),
                graph._wave_size,
                num_nodes - num_inserted,
            )
            graph._insert(
                np.arange(num_inserted, num_inserted + batch_size),
                levels[num_inserted : num_inserted + batch_size],
                beam,
            )
            num_inserted += batch_size
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` nearest nodes found per query, nearest first, ``NO_NODE``-padded."""
        results = []
        for start in range(0, len(queries), self._wave_size):
            batch = queries[start : start + self._wave_size]
            nodes = np.zeros((len(batch), 1), np.int32)
            for layer in range(self._top_layer, -1, -1):
                nodes = self._search_layer(
                    batch, nodes[:, 0], layer, 1 if layer else beam
                )
            results.append(nodes)
        return np.concatenate(results)

    @property
    def _top_layer(self) -> int:
        return self.offsets[1] // self.degree - 2

    @property
    def _wave_size(self) -> int:
        return int(np.clip(_INSERT_BATCH_ELEMENTS // self.vectors.shape[1], 16, 256))

    def _places(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        first_slot = (layer + 1) * self.degree if layer else 0
        return self.offsets[nodes, None] + np.arange(
            first_slot, (layer + 2) * self.degree
        )

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam: int
    ) -> np.ndarray:
        """Expand each query's nearest open node until its ``beam`` best have all been expanded."""
        active = np.arange(len(queries))
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        distances = np.full(nodes.shape, np.inf)
        is_open = np.zeros(nodes.shape, bool)
        nodes[:, 0], is_open[:, 0] = entry_points, True
        distances[:, 0] = _squared_norms(self.vectors[entry_points] - queries)
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        visited[active, entry_points] = visited[:, NO_NODE] = True
        while len(active := active[is_open[active].any(axis=1)]):
            nearest = is_open[active].argmax(axis=1)
            is_open[active, nearest] = False
            candidates = self.neighbours[self._places(nodes[active, nearest], layer)]
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            differences = self.vectors.take(candidates[is_new], axis=0)
            differences -= np.repeat(queries[active], is_new.sum(axis=1), axis=0)
            candidate_distances = np.full(candidates.shape, np.inf)
            candidate_distances[is_new] = _squared_norms(differences)
            best = np.argsort(
                np.hstack([distances[active], candidate_distances]),
                axis=1,
                kind="stable",
            )
            best = best[:, :beam] + np.arange(len(active))[:, None] * best.shape[1]
            for current, added in (
                (nodes, candidates),
                (distances, candidate_distances),
                (is_open, is_new),
            ):
                current[active] = np.hstack([current[active], added]).take(best)
        return nodes

    def _insert(self, batch: np.ndarray, levels: np.ndarray, beam: int) -> None:
        entry_points = np.zeros(len(batch), np.int32)
        for layer in range(self._top_layer, -1, -1):
            in_layer = levels >= layer
            layer_beam = beam if in_layer.any() else 1
            candidates = self._search_layer(
                self.vectors[batch], entry_points, layer, layer_beam
            )
            entry_points = candidates[:, 0]
            if in_layer.any():
                selected = self._select(
                    batch[in_layer], candidates[in_layer], self.degree
                )
                self.neighbours[
                    self._places(batch[in_layer], layer)[:, : selected.shape[1]]
                ] = selected
                self._link_back(batch[in_layer], selected, layer)

    def _link_back(self, sources: np.ndarray, targets: np.ndarray, layer: int) -> None:
        """Add reverse edges from targets to sources, pruning neighbour lists that overflow."""
        row, column = np.nonzero(targets != NO_NODE)
        order = np.argsort(targets[row, column], kind="stable")
        sources = sources[row][order]
        targets = targets[row, column][order]
        group_offsets = run_offsets(targets)
        group_idx = offsets_to_row_indices(group_offsets)
        counts = np.diff(group_offsets)
        incoming = np.full((len(counts), counts.max()), NO_NODE, np.int32)
        incoming[group_idx, np.arange(len(sources)) - group_offsets[group_idx]] = (
            sources
        )
        by_count = np.argsort(counts, kind="stable")
        for chunk in np.array_split(by_count, 4 * len(by_count) // self._wave_size + 1):
            nodes = targets[group_offsets[chunk]]
            slots = self._places(nodes, layer)
            candidates = np.hstack(
                [self.neighbours[slots], incoming[chunk, : counts[chunk].max()]]
            )
            self.neighbours[slots] = self._select(nodes, candidates, slots.shape[1])

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours with the HNSW diversity heuristic.

        Candidates are visited nearest first and selected unless they are closer to an already
        selected one than to the node. This preserves edges to other clusters. Remaining slots are
        filled with the nearest pruned candidates.
        """
        rows = np.arange(len(nodes))[:, None]
        differences = self.vectors[candidates]
        differences -= self.vectors[nodes, None]
        distances = np.where(candidates == NO_NODE, np.inf, _squared_norms(differences))
        occludes = (
            differences @ differences.transpose(0, 2, 1) > distances[:, :, None] / 2
        )
        pruned = candidates == NO_NODE
        selected = np.zeros(candidates.shape, bool)
        for column in np.argsort(distances, axis=1, kind="stable").T[:, :, None]:
            selected[rows, column] = accepted = ~pruned[rows, column]
            pruned |= occludes[rows[:, 0], column[:, 0]] & accepted
        return candidates[
            rows, np.lexsort((distances, ~selected), axis=1)[:, :max_neighbours]
        ]


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)
