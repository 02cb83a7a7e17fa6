"""Pack batches of small records into binary rows to reduce per-row shuffle overhead."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

PACKED_SCHEMA = "block bigint, kind string, records binary"


class RecordType:
    """A record schema, identified by ``kind``, with a NumPy dtype for each field."""

    def __init__(self, kind: str, **fields: str) -> None:
        self._kind = kind
        self._type = np.dtype(list(fields.items()))

    def of(self, **fields: np.ndarray) -> np.ndarray:
        """Build a structured array from equal-length columns. Omitted fields default to zero."""
        records = np.zeros(max(map(len, fields.values())), self._type)
        for name, values in fields.items():
            records[name] = values
        return records

    def pack(self, records: np.ndarray, block_ids: np.ndarray) -> pa.Table:
        """Serialize records into one row per destination block."""
        order = np.argsort(block_ids)
        starts = run_starts(block_ids[order])
        offsets = pa.array(np.append(starts, len(order)) * records.itemsize, pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(records.take(order).view(np.uint8)),
        ]
        return pa.table(
            {
                "block": block_ids[order[starts]],
                "kind": pa.repeat(self._kind, len(starts)),
                "records": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
            }
        )

    def rows(self, packed: pa.Table) -> pa.Table:
        """Filter a packed table to rows of this record type."""
        return packed.filter(pc.equal(packed["kind"], self._kind))

    def unpack(self, packed: pa.Table) -> np.ndarray:
        """Deserialize all records of this type into a structured array."""
        payloads = self.rows(packed)["records"].to_pylist()
        return np.frombuffer(bytearray().join(payloads), self._type)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def find_indices(values: np.ndarray, unique_values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``unique_values``, which must contain all of them."""
    return pd.Index(unique_values).get_indexer(values)


def sum_by_pair(
    records: np.ndarray, first_key: str, second_key: str, sum_field: str
) -> np.ndarray:
    """Sum ``sum_field`` per key pair. Output records with the same ``first_key`` are contiguous."""
    pair_ids = (
        pd.factorize(records[first_key])[0] * len(records)
        + pd.factorize(records[second_key])[0]
    )
    order = np.argsort(pair_ids)
    starts = run_starts(pair_ids[order])
    sums = records.take(order[starts])
    sums[sum_field] = np.add.reduceat(records[sum_field][order], starts)
    return sums


def xxhash64(values: np.ndarray, seed: int = 42) -> np.ndarray:
    """Compute the XXH64 hash of each bigint, matching Spark SQL's ``xxhash64``."""
    hashes = values.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes = (hashes << 31 | hashes >> 33) * np.uint64(0x9E3779B185EBCA87)
    hashes ^= np.uint64((seed + 0x27D4EB2F165667C5 + 8) % 2**64)
    hashes = (hashes << 27 | hashes >> 37) * np.uint64(0x9E3779B185EBCA87)
    hashes += np.uint64(0x85EBCA77C2B2AE63)
    hashes = (hashes ^ hashes >> 33) * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes = (hashes ^ hashes >> 29) * np.uint64(0x165667B19E3779F9)
    return (hashes ^ hashes >> 32).view(np.int64)
