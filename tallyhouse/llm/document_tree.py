"""An FP-tree of documents (after Han, Pei and Yin, 2000), searched by branch and bound.

Each document is a path of its terms, most common first, so similar documents share a prefix.
Non-branching runs of terms are compressed into one node. Each node stores the maximum frequency of
each term and the minimum length norm in its subtree. Scores increase with frequency and decrease
with the norm, so scoring a node like a document gives an upper bound for its subtree. For a leaf,
the bound is the document's exact score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import lengths_to_offsets

# Maximum number of nodes popped from the search stack and scored in one vectorised operation.
NODES_AT_ONCE = 512
_LAST_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class BM25Scoring:
    """BM25 in integer arithmetic, so that scores and ties do not depend on summation order.

    ``k1_tenths`` controls term frequency saturation (higher values saturate more slowly), and
    ``b_percent`` controls the strength of document length normalisation.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 1 or not 0 <= self.b_percent < 100:
            raise ValueError("k1_tenths must be positive, and b_percent from 0 to 99")

    def weight(self, doc_freq: int, n_docs: int) -> int:
        """Return a term's inverse document frequency, scaled by 1000."""
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def length_norm(self, n_terms: int, n_docs: int, total_terms: int) -> int:
        """Return the length norm, scaled so that a document of average length gets 100."""
        return 100 - self.b_percent + self.b_percent * n_terms * n_docs // total_terms

    def scores(
        self, frequencies: np.ndarray, norms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Score each row of term frequencies, given per-row norms and per-term weights."""
        scaled = 1000 * frequencies.astype(np.int64)
        return (
            1_000_000 * scaled // (scaled + self.k1_tenths * norms[:, None])
        ) @ weights


class TopKRanking:
    """The running top-k documents for one query. Ties are broken by ascending id, nulls last."""

    def __init__(self, size: int):
        self._size = size
        self._places: list[tuple[int, int, bool]] = []

    def could_admit(self, bounds: np.ndarray, min_ids: np.ndarray) -> np.ndarray:
        """Return whether each score upper bound and minimum id could qualify for the top k."""
        if len(self._places) < self._size:
            return bounds > 0
        neg_score, last_id, _ = self._places[-1]
        return (bounds > -neg_score) | ((bounds == -neg_score) & (min_ids <= last_id))

    def offer(self, scores: np.ndarray, ids: np.ndarray, is_null: np.ndarray) -> None:
        top_k = np.lexsort((is_null, ids, -scores))[: self._size]
        candidates = zip(
            (-scores[top_k]).tolist(), ids[top_k].tolist(), is_null[top_k].tolist()
        )
        self._places = sorted([*self._places, *candidates])[: self._size]

    def documents(self) -> list[tuple[int | None, int]]:
        """Return each document's id and score, highest score first."""
        return [
            (None if is_null else id_, -neg_score)
            for neg_score, id_, is_null in self._places
        ]


class DocumentTree:
    """An FP-tree over a batch of documents. Leaves (documents) are indexed before internal nodes.

    ``vectors`` holds each document's ``doc_id``, ``terms`` and ``counts``. Terms are indexed by
    their rank in ``term_ranks``, and terms with a negative rank are dropped.
    """

    def __init__(
        self, vectors: pa.RecordBatch, norms: np.ndarray, term_ranks: np.ndarray
    ):
        ranks = term_ranks[vectors["terms"].flatten().to_numpy()]
        has_rank = ranks >= 0
        doc_idx = pc.list_parent_indices(vectors["terms"]).to_numpy()[has_rank]
        ranks = ranks[has_rank]
        counts = vectors["counts"].flatten().to_numpy()[has_rank]
        self._n_docs = len(vectors)
        n_ranks = int(term_ranks.max()) + 1

        flat_paths = (np.sort(doc_idx * n_ranks + ranks) % n_ranks).tolist()
        offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=self._n_docs))
        internal_nodes = _build_internal_nodes(
            [flat_paths[start:end] for start, end in pairwise(offsets)]
        )
        self._children = np.fromiter(chain.from_iterable(internal_nodes), np.int64)
        self._first_child = lengths_to_offsets(
            [0] * self._n_docs + list(map(len, internal_nodes))
        )

        n_nodes = self._n_docs + len(internal_nodes)
        self._unnamed = vectors["doc_id"].is_null().to_numpy(zero_copy_only=False)
        self._min_id = np.resize(
            vectors["doc_id"].fill_null(_LAST_ID).to_numpy(), n_nodes
        )
        self._min_norm = np.resize(norms, n_nodes)
        self._max_count = np.zeros(
            (n_nodes, n_ranks), np.min_scalar_type(counts.max(initial=0))
        )
        self._max_count[doc_idx, ranks] = counts
        for parent, children in enumerate(map(np.array, internal_nodes), self._n_docs):
            self._max_count[children].max(axis=0, out=self._max_count[parent])
            self._min_norm[parent] = self._min_norm[children].min()
            self._min_id[parent] = self._min_id[children].min()

    def search(
        self,
        ranks: np.ndarray,
        weights: np.ndarray,
        scoring: BM25Scoring,
        ranking: TopKRanking,
    ) -> int:
        """Update ``ranking`` with a query's top documents and return how many were scored.

        The search is depth-first and visits the subtrees with the highest upper bounds first. Their
        results raise the top-k threshold, and subtrees whose bound falls below it are pruned.
        """
        stack = [np.array([len(self._min_id) - 1])]
        n_scored = 0
        while stack:
            nodes = stack.pop()
            counts = self._max_count[nodes[:, None], ranks]
            bounds = scoring.scores(counts, self._min_norm[nodes], weights)
            eligible = ranking.could_admit(bounds, self._min_id[nodes])
            is_doc = nodes < self._n_docs
            n_scored += np.count_nonzero(is_doc)
            if len(docs := nodes[eligible & is_doc]):
                ranking.offer(
                    bounds[eligible & is_doc], self._min_id[docs], self._unnamed[docs]
                )
            if len(parent_idx := np.flatnonzero(eligible & ~is_doc)):
                children = self._children_of(
                    nodes[parent_idx[np.argsort(-bounds[parent_idx])]]
                )
                starts = reversed(range(0, len(children), NODES_AT_ONCE))
                stack += [children[start : start + NODES_AT_ONCE] for start in starts]
        return n_scored

    def _children_of(self, parents: np.ndarray) -> np.ndarray:
        ends = self._first_child[parents + 1]
        child_counts = ends - self._first_child[parents]
        offsets = (ends - child_counts.cumsum()).repeat(child_counts)
        return self._children[offsets + np.arange(len(offsets))]


def _build_internal_nodes(paths: list[list[int]]) -> list[list[int]]:
    """Return the children of each internal node, numbering nodes bottom-up from ``len(paths)``.

    After sorting, the common prefix length of adjacent paths determines which subtrees end there.
    """
    order = sorted(range(len(paths)), key=paths.__getitem__)
    prefix_lengths = [
        _common_prefix_length(paths[i], paths[j]) for i, j in pairwise(order)
    ]
    internal_nodes: list[list[int]] = []
    stack: list[tuple[int, list[int]]] = []
    for node, depth in zip(order, [*prefix_lengths, -1]):
        while stack and stack[-1][0] > depth:
            internal_nodes.append([*stack.pop()[1], node])
            node = len(paths) + len(internal_nodes) - 1
        if not stack or stack[-1][0] < depth:
            stack.append((depth, []))
        stack[-1][1].append(node)
    return internal_nodes


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))
