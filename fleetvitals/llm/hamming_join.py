"""Hamming-distance self-join of 64-bit fingerprints using binary tries.

Pairs of trie nodes are traversed top-down, and a pair is pruned as soon as the Hamming distance between its paths
exceeds the error budget. The budget grows with depth: if ``k`` errors are spread over ``k + 1`` blocks of bits, there
is a cyclic rotation of the blocks in which the first ``n`` blocks contain fewer than ``n`` errors, for every ``n``.
One trie is therefore built per rotation, where the first block allows no errors and each later block allows one more.
This prunes near the root, where a fixed budget would accept nearly every pair.

Spark expands the top of the tries until each node pair fits in a task, and tasks traverse the rest locally.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.arrays import list_lengths
from fleetvitals.llm.batches import MEGABYTE, map_batches
from fleetvitals.operators.components import union_sets
from fleetvitals.operators.joins import union_all
from fleetvitals.workspace import materialize

MAX_PAIR_SIZE = 200_000

# Composite key of a node pair: the trie's rotation, the depth, the smaller of the two paths, and the paths' XOR.
_PAIR_KEY = ["rotation", "depth", "path", "differing"]
_PAIRS_PER_STEP = 1 << 16
_PREFIX_MASKS = np.array(
    [(1 << 64) - (1 << 64 - length) for length in range(65)], np.uint64
)
_POWERS_OF_TWO = np.uint64(1) << np.arange(64, dtype=np.uint64)


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_pair_size: int = MAX_PAIR_SIZE
) -> DataFrame:
    """Return ``(src, dst)`` edges spanning exactly the components formed by pairs within ``max_distance`` bits.

    ``fingerprints(node, fingerprint)`` must have unique fingerprints. Each task returns a spanning forest rather
    than every matching pair, and no node pair sent to a task has more than ``max_pair_size`` members.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    num_blocks = max(max_distance + 1, 2)
    width = 64 // num_blocks
    keys = [_rotate_left("fingerprint", block * width) for block in range(num_blocks)]
    members = fingerprints.select(
        "node", F.posexplode(F.array(*keys)).alias("rotation", "key")
    )
    members = _project_at_depth(members, width, F.lit(0).cast("bigint"))
    task_inputs = []
    for level in range(1, num_blocks):
        prefix = F.shiftrightunsigned("key", 64 - level * width)
        is_complete = (F.col("differing") == 0) | (F.min(prefix) != F.max(prefix))
        pair_sizes = members.groupBy(_PAIR_KEY).agg(
            F.count("*").alias("size"), is_complete.alias("is_complete")
        )
        oversized_pairs = materialize(
            pair_sizes.filter(F.col("size") > max_pair_size), "crowded-nodes"
        )
        if oversized_pairs.isEmpty():
            break
        task_inputs.append(members.join(oversized_pairs, _PAIR_KEY, "left_anti"))
        members = members.join(
            oversized_pairs.filter("is_complete"), _PAIR_KEY, "left_semi"
        )
        members = materialize(
            _descend(members, level * width, width, min(level, max_distance)),
            "trie-nodes",
        )
    pairs = (
        union_all([*task_inputs, members])
        .groupBy(_PAIR_KEY)
        .agg(F.collect_list(F.struct("key", "node")).alias("leaves"))
    )
    budgets = np.clip((np.arange(65) - 1) // width, 0, max_distance)
    find_edges = partial(_find_edges_in_pairs, budgets=budgets)
    return map_batches(
        pairs.filter(F.size("leaves") > 1),
        find_edges,
        "src bigint, dst bigint",
        MEGABYTE,
    )


def _rotate_left(col_name: str, num_bits: int) -> Column:
    return F.shiftleft(col_name, num_bits).bitwiseOR(
        F.shiftrightunsigned(col_name, -num_bits % 64)
    )


def _project_at_depth(members: DataFrame, depth: int, diff_mask: Column) -> DataFrame:
    prefix = F.shiftrightunsigned("key", 64 - depth)
    path = F.least(prefix, prefix.bitwiseXOR(diff_mask))
    return members.select(
        "rotation",
        F.lit(depth).alias("depth"),
        path.alias("path"),
        diff_mask.alias("differing"),
        "key",
        "node",
    )


def _descend(members: DataFrame, depth: int, width: int, budget: int) -> DataFrame:
    """Explode members into every descendant pair one block deeper that stays within the error budget."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(budget + 1)
        for bits in combinations(range(width), n)
    ]
    exploded = members.withColumn(
        "flip", F.explode(F.lit(flip_masks).cast("array<bigint>"))
    )
    descendants = _project_at_depth(
        exploded,
        depth + width,
        F.shiftleft("differing", width).bitwiseOR(F.col("flip")),
    )
    return descendants.filter(F.bit_count("differing") <= budget)


def _find_edges_in_pairs(pairs: pa.RecordBatch, budgets: np.ndarray) -> tuple:
    leaves = pairs["leaves"].flatten()
    keys = leaves.field("key").to_numpy().view(np.uint64)
    nodes = leaves.field("node").to_numpy()
    rotations, depths, paths, diff_masks = (
        pairs[name].to_numpy() for name in _PAIR_KEY
    )
    sources, targets = [], []
    for rotation in np.unique(rotations):
        mask = rotations == rotation
        leaf_mask = np.repeat(mask, list_lengths(pairs["leaves"]))
        unique_keys, first_indices = np.unique(keys[leaf_mask], return_index=True)
        trie = _Trie(unique_keys)
        left, right = (
            trie.find(side[mask].view(np.uint64), depths[mask])
            for side in (paths, paths ^ diff_masks)
        )
        both_exist = (left >= 0) & (right >= 0)
        roots = trie.join(left[both_exist], right[both_exist], budgets)
        node_ids = nodes[leaf_mask][first_indices]
        is_non_root = roots != np.arange(len(roots))
        sources.append(node_ids[is_non_root])
        targets.append(node_ids[roots[is_non_root]])
    return np.concatenate(sources), np.concatenate(targets)


class _Trie:
    """A path-compressed binary trie over sorted keys. Node ``i`` is a leaf, and ``n + i`` splits after key ``i``."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        leaves = np.arange(len(keys))
        splits = np.arange(len(keys) - 1)
        self.depth = np.concatenate(
            [np.full(len(keys), 64), _common_prefix_length(keys[:-1], keys[1:])]
        )
        self.first, self.last = self._leaves_below(
            np.concatenate([keys, keys[:-1]]), self.depth
        )
        self.zero = np.concatenate(
            [leaves, self._node_above(self.first[len(keys) :], splits)]
        )
        self.one = np.concatenate(
            [leaves, self._node_above(splits + 1, self.last[len(keys) :])]
        )

    def find(self, paths: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the node for each path, or -1 if the path is not in the trie."""
        first, last = self._leaves_below(
            paths << (64 - depths).astype(np.uint64), depths
        )
        nodes = np.full(len(paths), -1)
        nodes[first <= last] = self._node_above(
            first[first <= last], last[first <= last]
        )
        return nodes

    def join(
        self, left: np.ndarray, right: np.ndarray, budgets: np.ndarray
    ) -> np.ndarray:
        """Union matching leaves under the given node pairs and return the smallest leaf in each leaf's component."""
        roots = run_ids = np.arange(len(self.keys))
        stack = [np.stack([left, right])]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIRS_PER_STEP:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            first = self.first[pairs]
            last = self.last[pairs]
            depth = self.depth[pairs].min(axis=0)
            distances = np.bitwise_count(
                (self.keys[first[0]] ^ self.keys[first[1]]) & _PREFIX_MASKS[depth]
            )
            # Prune pairs whose leaves are already all in one component, as they cannot add a connection.
            is_connected = (run_ids[first] == run_ids[last]).all(axis=0) & (
                roots[first[0]] == roots[first[1]]
            )
            is_candidate = (distances <= budgets[depth]) & ~is_connected
            if (is_match := is_candidate & (depth == 64)).any():
                union_sets(roots, *pairs[:, is_match])
                run_ids = np.cumsum(np.diff(roots, prepend=0) != 0)
            if (should_expand := is_candidate & (depth < 64)).any():
                stack.append(self._children(*pairs[:, should_expand]))
        return roots

    def _children(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Expand the shallower node of each pair into its children. A node paired with itself yields three pairs."""
        self_paired, left, right = (
            left[left == right],
            left[left != right],
            right[left != right],
        )
        shallow = np.where(self.depth[left] <= self.depth[right], left, right)
        deep = left + right - shallow
        zero = self.zero[self_paired]
        one = self.one[self_paired]
        return np.hstack(
            [
                (zero, one),
                (self.zero[shallow], deep),
                (self.one[shallow], deep),
                (zero, zero),
                (one, one),
            ]
        )

    def _leaves_below(
        self, keys: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        masks = _PREFIX_MASKS[depths]
        return (
            np.searchsorted(self.keys, keys & masks),
            np.searchsorted(self.keys, keys | ~masks, "right") - 1,
        )

    def _node_above(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        split_mask = _PREFIX_MASKS[
            np.minimum(_common_prefix_length(self.keys[first], self.keys[last]) + 1, 64)
        ]
        split = np.searchsorted(self.keys, self.keys[last] & split_mask) - 1
        return np.where(first == last, first, len(self.keys) + split)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return 64 - np.searchsorted(_POWERS_OF_TWO, left ^ right, "right")
