"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) from byte n-gram counts.

A byte is predicted as eight binary decisions. Each decision, conditioned on the byte's earlier
bits, has a context tree over the preceding bytes. A node averages its own Krichevsky-Trofimov (KT)
estimate with the product of its children, which mixes all trees up to the full depth. These block
probabilities depend only on counts, so subtrees can be built independently and merged at the top
two levels (the `crown`).

An n-gram is packed into an integer with the predicted byte as the most significant byte, followed
by its context from most to least recent. A node key is a sentinel 1 bit, the bits decided so far,
and then the context, so dropping the least significant byte gives the parent's key.
"""

import math
from dataclasses import dataclass

import numpy as np

from shoptrail.llm.batches import find_sorted, run_starts

# Context length in bytes at the subtree roots. The levels above have fewer than 66,000 nodes.
SUBTREE_DEPTH = 2

_LOG_GAMMA_TABLE_SIZE = 64
_LOG_GAMMA_TABLE = np.array(
    [math.inf, *(math.lgamma(n / 2) for n in range(1, _LOG_GAMMA_TABLE_SIZE))]
)


@dataclass(frozen=True)
class Level:
    """Sorted nodes at one depth, with bit counts, weighted log probabilities and mixing weights."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def weigh(
        cls, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, log_children=None
    ) -> "Level":
        """Mix each node's KT estimate with its children's summed log probability, if it has any."""
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1.0)
        )
        log_kt -= math.log(math.pi)
        if log_children is None:
            return cls(nodes, zeros, ones, log_kt, np.ones(len(nodes)))
        log_total = np.logaddexp(log_kt, log_children)
        return cls(
            nodes, zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total)
        )

    def sums_by_parent(self) -> list[np.ndarray]:
        """Return this level's partial sums by parent node, in the argument order of `weigh`."""
        return _sum_by_key(self.nodes >> 8, self.zeros, self.ones, self.log_weighted)

    def blend(self, nodes: np.ndarray, bits: np.ndarray, probs: np.ndarray) -> None:
        """Mix this level's estimates into the deeper levels' bit probabilities, in place."""
        found, indices = find_sorted(self.nodes, nodes)
        zeros = self.zeros[indices]
        ones = self.ones[indices]
        weight = self.own_share[indices]
        estimate = (np.where(bits[found], ones, zeros) + 0.5) / (zeros + ones + 1)
        probs[found] = weight * estimate + (1 - weight) * probs[found]


class Subtrees:
    """The levels from `SUBTREE_DEPTH` down, for a set of contexts with complete n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, depth: int):
        self._depth = depth
        self._levels_by_bit = []
        for bit_index in range(8):
            leaves, bits = self._decisions(ngrams, bit_index)
            order = np.argsort(leaves)
            ones = (counts * bits)[order]
            levels = [
                Level.weigh(*_sum_by_key(leaves[order], counts[order] - ones, ones))
            ]
            for _ in range(depth - SUBTREE_DEPTH):
                levels.append(Level.weigh(*levels[-1].sums_by_parent()))
            self._levels_by_bit.append(levels)

    def crown_sums(self) -> list[np.ndarray]:
        """Return the partial sums these subtrees contribute to the level above their roots."""
        sums_by_bit = [levels[-1].sums_by_parent() for levels in self._levels_by_bit]
        return [np.concatenate(parts) for parts in zip(*sums_by_bit)]

    def code_lengths(self, ngrams: np.ndarray, crown: list[Level]) -> np.ndarray:
        """Return the code length in bits of each predicted byte, including for unseen n-grams."""
        lengths = np.zeros(len(ngrams))
        for bit_index, levels in enumerate(self._levels_by_bit):
            nodes, bits = self._decisions(ngrams, bit_index)
            probs = np.full(len(ngrams), 0.5)
            for level in [*levels, *crown]:
                level.blend(nodes, bits, probs)
                nodes = nodes >> 8
            lengths -= np.log2(probs)
        return lengths

    def _decisions(
        self, ngrams: np.ndarray, bit_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf key and bit value at `bit_index` of each n-gram's predicted byte."""
        context_bits = 8 * self._depth
        symbols = ngrams >> context_bits
        contexts = ngrams & ((1 << context_bits) - 1)
        prefixes = (symbols | 256) >> (8 - bit_index)
        return prefixes << context_bits | contexts, (symbols >> (7 - bit_index)) & 1


def build_top_levels(sums: list[np.ndarray]) -> list[Level]:
    """Build the top two levels from all subtrees' `crown_sums`, summed and sorted by node."""
    lower_level = Level.weigh(*sums)
    return [lower_level, Level.weigh(*lower_level.sums_by_parent())]


def get_subtree_keys(ngrams: np.ndarray, depth: int) -> np.ndarray:
    """Return each n-gram's subtree key: its `SUBTREE_DEPTH` most recent context bytes."""
    return (ngrams >> 8 * (depth - SUBTREE_DEPTH)) & ((1 << 8 * SUBTREE_DEPTH) - 1)


def _sum_by_key(sorted_keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    starts = run_starts(sorted_keys)
    return [sorted_keys[starts], *(np.add.reduceat(array, starts) for array in values)]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log gamma at multiples of 0.5, by table lookup if small, else Stirling's series."""
    result = (x - 0.5) * np.log(x) - x + math.log(2 * math.pi) / 2
    result += (1 / 12 - 1 / (360 * x * x)) / x
    in_table = 2 * x < _LOG_GAMMA_TABLE_SIZE
    result[in_table] = _LOG_GAMMA_TABLE[(2 * x[in_table]).astype(np.intp)]
    return result
