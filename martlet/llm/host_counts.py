"""Aggregate 64-bit hash counts across a host's shards and return the totals to each shard.

Hashes are packed into one row per shard and bucket for the shuffle. Larger hosts have more
buckets, and each shard emits a hash once regardless of how many pages contain it, so no task
processes an entire large host.

Most hashes occur on only one page. To avoid shuffling them, shards first exchange fingerprints:
the leading bits of each hash, which take under three bytes each when sorted and compressed. A hash
is then shuffled only if another shard has the same fingerprint or its local count exceeds one.
This prefilter has no false negatives, because equal hashes have equal fingerprints.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martlet.llm.batches import compress_bytes, decompress_bytes

# Approximate bucket size, in shards' worth of hashes. Does not affect the totals.
SHARDS_PER_BUCKET = 4

PACKED_COUNTS_SCHEMA = (
    "host string, shard long, bucket long, hashes array<long>, counts array<long>"
)
FINGERPRINTS_SCHEMA = "host string, shard long, bucket long, marks binary"

# About 3% of fingerprints collide in a bucket of 500,000 hashes. This does not affect the totals.
_FINGERPRINT_BITS = 24


class HashCounts(NamedTuple):
    """Distinct ``hashes`` and the count of each."""

    hashes: np.ndarray
    counts: np.ndarray

    def of(self, hashes: np.ndarray | list[int]) -> np.ndarray:
        """Look up the count of each of ``hashes``, defaulting to 0 for unknown hashes."""
        indices = pc.index_in(
            pa.array(hashes, pa.int64()), pa.array(self.hashes, pa.int64())
        )
        return np.append(self.counts, 0)[indices.fill_null(-1).to_numpy()]


def build_fingerprint_rows(shard: pa.Table, hashes: np.ndarray) -> pa.Table:
    """Build ``FINGERPRINTS_SCHEMA`` rows for a ``shard`` with columns ``host, shard, shards``."""
    fingerprints = np.sort(_hash_fingerprints(shard, hashes))
    fingerprints = fingerprints[np.diff(fingerprints, prepend=-1) > 0]
    starts = np.flatnonzero(np.diff(fingerprints >> _FINGERPRINT_BITS, prepend=-1))
    keys = _bucket_keys(shard, fingerprints[starts] >> _FINGERPRINT_BITS)
    return _encode_fingerprints(keys, np.split(fingerprints, starts)[1:])


def find_shared_fingerprints(rows: DataFrame) -> DataFrame:
    """Filter ``FINGERPRINTS_SCHEMA`` rows to fingerprints shared by multiple shards of a host."""

    def filter_shared(bucket: pa.Table) -> pa.Table:
        per_shard = _decode_fingerprints(bucket)
        fingerprints = np.concatenate(per_shard)
        ordered = np.sort(fingerprints)
        is_shared = _is_in(fingerprints, ordered[1:][ordered[1:] == ordered[:-1]])
        masks = np.split(is_shared, np.cumsum([len(values) for values in per_shard]))
        keys = bucket.select(["host", "shard", "bucket"])
        return _encode_fingerprints(
            keys, [values[mask] for values, mask in zip(per_shard, masks)]
        )

    return rows.groupBy("host", "bucket").applyInArrow(
        filter_shared, FINGERPRINTS_SCHEMA
    )


def filter_repeat_candidates(
    shard: pa.Table, local: HashCounts, shared: pa.Table
) -> HashCounts:
    """Keep hashes that repeat within the ``shard`` or whose fingerprint is in ``shared``."""
    fingerprints = np.concatenate(
        [np.empty(0, np.int64), *_decode_fingerprints(shared)]
    )
    is_candidate = (local.counts > 1) | _is_in(
        _hash_fingerprints(shard, local.hashes), fingerprints
    )
    return HashCounts(local.hashes[is_candidate], local.counts[is_candidate])


def pack_counts(shard: pa.Table, local: HashCounts) -> pa.Table:
    """Build ``PACKED_COUNTS_SCHEMA`` rows for a ``shard`` with columns ``host, shard, shards``."""
    bucket_ids = _assign_buckets(shard, local.hashes)
    order = np.argsort(bucket_ids)
    buckets, sizes = np.unique(bucket_ids, return_counts=True)
    keys = _bucket_keys(shard, buckets)
    return _append_list_columns(
        keys, sizes, HashCounts(local.hashes[order], local.counts[order])
    )


def unpack_counts(rows: pa.Table) -> HashCounts:
    return HashCounts(
        *(
            rows[name].combine_chunks().flatten().to_numpy()
            for name in HashCounts._fields
        )
    )


def host_totals(rows: DataFrame) -> DataFrame:
    """Replace counts in ``PACKED_COUNTS_SCHEMA`` rows with host totals, dropping totals below 2."""

    def sum_counts(bucket: pa.Table) -> pa.Table:
        hashes, counts = unpack_counts(bucket)
        ids = np.unique(hashes, return_inverse=True)[1]
        totals = np.bincount(ids, counts).astype(np.int64)[ids]
        is_repeated = totals > 1
        row_ids = pc.list_parent_indices(bucket["hashes"].combine_chunks()).to_numpy()
        source_rows, sizes = np.unique(row_ids[is_repeated], return_counts=True)
        keys = bucket.select(["host", "shard", "bucket"]).take(source_rows)
        return _append_list_columns(
            keys, sizes, HashCounts(hashes[is_repeated], totals[is_repeated])
        )

    return rows.groupBy("host", "bucket").applyInArrow(sum_counts, PACKED_COUNTS_SCHEMA)


def _assign_buckets(shard: pa.Table, hashes: np.ndarray) -> np.ndarray:
    return hashes % -(-shard["shards"][0].as_py() // SHARDS_PER_BUCKET)


def _bucket_keys(shard: pa.Table, buckets: np.ndarray) -> pa.Table:
    keys = shard.select(["host", "shard"]).take(np.zeros_like(buckets))
    return keys.append_column("bucket", pa.array(buckets))


def _hash_fingerprints(shard: pa.Table, hashes: np.ndarray) -> np.ndarray:
    """Return each hash's fingerprint: its bucket id followed by its leading bits."""
    leading_bits = (hashes >> (64 - _FINGERPRINT_BITS)) & ((1 << _FINGERPRINT_BITS) - 1)
    return _assign_buckets(shard, hashes) << _FINGERPRINT_BITS | leading_bits


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _encode_fingerprints(keys: pa.Table, fingerprints: list[np.ndarray]) -> pa.Table:
    """Delta-encode, byte-shuffle and compress each row's sorted fingerprints.

    Byte shuffling groups the high bytes of the deltas, which are mostly zero and compress well.
    """
    deltas = (
        np.diff(row % (1 << _FINGERPRINT_BITS), prepend=0).astype("<u4")
        for row in fingerprints
    )
    payloads = [
        compress_bytes(row.view(np.uint8).reshape(-1, 4).T.tobytes()) for row in deltas
    ]
    return keys.append_column("marks", pa.array(payloads, pa.binary()))


def _decode_fingerprints(rows: pa.Table) -> list[np.ndarray]:
    """Decode each row's fingerprints. The inverse of ``_encode_fingerprints``."""

    def decode_row(bucket: int, payload: bytes) -> np.ndarray:
        deltas = (
            np.frombuffer(decompress_bytes(payload), np.uint8)
            .reshape(4, -1)
            .T.tobytes()
        )
        return bucket << _FINGERPRINT_BITS | np.cumsum(
            np.frombuffer(deltas, "<u4"), dtype=np.int64
        )

    return list(map(decode_row, rows["bucket"].to_pylist(), rows["marks"].to_pylist()))


def _append_list_columns(
    keys: pa.Table, sizes: np.ndarray, values: HashCounts
) -> pa.Table:
    offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
    for name, column in values._asdict().items():
        keys = keys.append_column(
            name, pa.ListArray.from_arrays(offsets, pa.array(column))
        )
    return keys
