"""Link 64-bit fingerprints within a Hamming distance, using a self-join of their binary trie.

Trie nodes are traversed in pairs. A pair is pruned once the Hamming distance between its prefixes
exceeds ``budget``, the maximum distance.

Two fingerprints within distance k match on at least one of k + 1 bands of bits. Each band is
rotated to the top of its own trie, so the subtrees below the band are independent and can be
distributed across tasks. When near duplicates skew a task, the traversal continues in Spark: the
task is split on one bit into pairs of halves, which are pruned and split again until every pair
fits. The result is exact: no fingerprint or link is dropped.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    getbit,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from martlet.operators.keyed import lookup_join, union_all
from martlet.sources.scratch import checkpoint_table

BITS = 64
TASK_ROWS = 100_000

_PAIRS_AT_ONCE = 1 << 16
# A task either self-joins one set of fingerprints or joins its left set with its right set.
_BOTH, _LEFT, _RIGHT = 0, 1, 2


def hamming_links(
    fingerprints: DataFrame, budget: int, max_task_rows: int = TASK_ROWS
) -> DataFrame:
    """Return ``(source, target)`` edges that connect fingerprints within ``budget`` bits.

    The edges form the same connected components as the full set of matching pairs. Column
    ``fingerprint`` must contain distinct longs and is scanned several times. Each task processes at
    most ``max_task_rows`` of them and returns fewer edges than that, however many pairs it finds.
    """
    if not 0 <= budget < BITS or max_task_rows < 2:
        raise ValueError(
            f"the budget is 0 to {BITS - 1} bits, and a task holds at least two rows"
        )
    band_bits = BITS // (budget + 1)
    num_buckets = math.ceil(4 * max(fingerprints.count(), 1) / max_task_rows)
    value = col("fingerprint")
    band_index = col("turn")
    banded = fingerprints.select(
        value, explode(lit(list(range(budget + 1)))).alias("turn")
    )
    band_value = expr(
        f"shiftrightunsigned(shiftleft(fingerprint, turn * {band_bits}), {BITS - band_bits})"
    )
    task_id = concat_ws(
        ":", band_index, pmod(xxhash64(band_value), lit(num_buckets)), lit("")
    )
    task_df = banded.select(
        task_id.alias("task"),
        band_index,
        lit(_BOTH).alias("side"),
        lit(0).alias("errors"),
        value,
    )

    def find_links(group: pa.Table) -> pa.Table:
        return _task_links(group, band_bits, budget)

    tasks = union_all(_iter_bounded_tasks(task_df, budget, max_task_rows)).groupBy(
        "task"
    )
    return tasks.applyInArrow(find_links, "source long, target long")


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, prefix_bits: int, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs that share the top ``prefix_bits`` and are within ``budget``.

    Both arrays must be sorted, distinct and unsigned, so a trie node is an index range whose path
    is the common prefix of its first and last values. A self-join yields each pair once.
    """
    tries = (left, right)
    stack = [_root_pairs(left, right, prefix_bits)]
    while stack:
        # Axis 0: the two tries. Axis 1: the first and last leaf of a node. Axis 2: the pairs.
        pairs = stack.pop()
        if pairs.shape[2] > _PAIRS_AT_ONCE:
            stack += np.array_split(pairs, 2, axis=2)
            continue
        suffix_masks = [
            _smear_bits_right(trie[first] ^ trie[last])
            for trie, (first, last) in zip(tries, pairs)
        ]
        free_bits = suffix_masks[0] | suffix_masks[1]
        is_candidate = (
            np.bitwise_count((left[pairs[0, 0]] ^ right[pairs[1, 0]]) & ~free_bits)
            <= budget
        )
        if left is right:
            is_candidate &= pairs[0, 0] < pairs[1, 1]
        is_match = is_candidate & (free_bits == 0)
        if is_match.any():
            yield pairs[0, 0, is_match], pairs[1, 0, is_match]

        children = []
        for side, is_higher in enumerate(
            [suffix_masks[0] >= suffix_masks[1], suffix_masks[0] < suffix_masks[1]]
        ):
            to_split = is_candidate & ~is_match & is_higher
            zeros = pairs[:, :, to_split]
            ones = pairs[:, :, to_split]
            mask = suffix_masks[side][to_split]
            zero_branch_max = tries[side][zeros[side, 0]] | (mask >> np.uint64(1))
            ones[side, 0] = np.searchsorted(tries[side], zero_branch_max, "right")
            zeros[side, 1] = ones[side, 0] - 1
            children += zeros, ones
        if (is_candidate & ~is_match).any():
            stack.append(np.concatenate(children, axis=2))


def _root_pairs(left: np.ndarray, right: np.ndarray, prefix_bits: int) -> np.ndarray:
    prefixes = [trie >> np.uint64(BITS - prefix_bits) for trie in (left, right)]
    common = np.intersect1d(*prefixes)
    return np.array(
        [
            [p.searchsorted(common), p.searchsorted(common, "right") - 1]
            for p in prefixes
        ]
    )


def _smear_bits_right(values: np.ndarray) -> np.ndarray:
    """Set all bits below the highest set bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values |= values >> np.uint64(shift)
    return values


def _task_links(task: pa.Table, band: int, budget: int) -> pa.Table:
    """Link each non-root fingerprint to the root of its connected component within the task."""
    values = task["fingerprint"].to_numpy()
    side = task["side"].to_numpy()
    shift = np.uint64(task["turn"][0].as_py() * band)
    bits = values.view(np.uint64)
    rotated = (bits << shift) | (bits >> (np.uint64(BITS) - shift) % np.uint64(BITS))
    order = np.lexsort((rotated, side))
    values, rotated = values[order], rotated[order]

    num_left = np.count_nonzero(side == _LEFT)
    left, right = (
        (rotated[:num_left], rotated[num_left:]) if num_left else (rotated, rotated)
    )
    pairs = (
        (src, dst + num_left)
        for src, dst in find_close_pairs(left, right, band, budget)
    )
    roots = _component_roots(len(values), pairs)
    non_root = roots != np.arange(len(values))
    return pa.table({"source": values[non_root], "target": values[roots[non_root]]})


def _component_roots(
    num_nodes: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest index in each node's connected component, using union-find."""
    roots = np.arange(num_nodes)
    for src, dst in pairs:
        while (unmerged := roots[src] != roots[dst]).any():
            src = roots[src[unmerged]]
            dst = roots[dst[unmerged]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(compressed := roots[roots], roots):
                roots = compressed
    return roots


def _iter_bounded_tasks(
    df: DataFrame, budget: int, max_task_rows: int
) -> Iterator[DataFrame]:
    """Yield the rows of tasks within ``max_task_rows``, splitting oversized tasks level by level.

    Tasks with an empty side cannot produce links and are skipped.
    """
    while True:
        task_stats = df.groupBy("task").agg(
            count("*").alias("rows"), bit_or("side").alias("sides")
        )
        joinable = task_stats.filter(col("sides").isin(_BOTH, _LEFT | _RIGHT))
        size_flags = checkpoint_table(
            joinable.select("task", (col("rows") <= max_task_rows).alias("fits"))
        )
        flagged_df = lookup_join(df, size_flags, "task", "inner")
        yield flagged_df.filter("fits").select("task", "turn", "side", "fingerprint")
        if size_flags.filter("NOT fits").isEmpty():
            return
        oversized_df = flagged_df.filter("NOT fits").drop("fits")
        df = checkpoint_table(
            _split_tasks(oversized_df).filter(col("errors") <= budget)
        )


def _split_tasks(df: DataFrame) -> DataFrame:
    """Split each task on its most balanced bit, creating one subtask per pair of halves.

    A bit used in an earlier split is constant on each side, so it is never counted twice.
    """
    bits = df.select(
        "task", "side", "fingerprint", explode(lit([*range(BITS)])).alias("bit")
    )
    bit_balance = F.sum(2 * getbit("fingerprint", "bit").cast("long") - 1)
    split_bits = (
        bits.groupBy("task", "bit", "side")
        .agg(F.abs(bit_balance).alias("imbalance"))
        .groupBy("task", "bit")
        .agg(F.sum("imbalance").alias("imbalance"))
        .groupBy("task")
        .agg(min_by("bit", struct("imbalance", "bit")).alias("branch"))
    )
    replicated_df = lookup_join(df, checkpoint_table(split_bits), "task").select(
        "*",
        getbit("fingerprint", "branch").cast("int").alias("own"),
        explode(lit([0, 1])).alias("partner"),
    )
    own_bit = col("own")
    partner_bit = col("partner")
    is_cross_pair = (col("side") == _BOTH) & (own_bit != partner_bit)
    side = when(is_cross_pair, own_bit + _LEFT).otherwise(col("side"))
    subtask = when(side == _RIGHT, 2 * partner_bit + own_bit).otherwise(
        2 * own_bit + partner_bit
    )
    return replicated_df.select(
        concat("task", subtask.cast("string")).alias("task"),
        "turn",
        side.alias("side"),
        (col("errors") + own_bit.bitwiseXOR(partner_bit)).alias("errors"),
        "fingerprint",
    )
