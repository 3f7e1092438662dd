"""Intermediate tables and bounded summaries that several operators share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of a membership filter: 2 MB, whatever the number of keys.
FILTER_BITS = 1 << 24
_BITMAP_BITS = 32768
#: Parts of a wide filter, and the most bits of a part: 16 MB in all, whatever the number of keys.
PARTS, PART_BITS = 1 << 10, 1 << 17
#: Hashes that a task holds before it deals them to the parts.
HELD_HASHES = 1 << 18


def shared_folder(spark: SparkSession) -> str:
    """A new path below the folder that ``spark.checkpoint.dir`` names.

    Only a session whose tasks run inside the driver's own process may leave
    the setting out; it then gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="corpus-")
    return f"{root.rstrip('/')}/corpus/{uuid.uuid4().hex}"


def stored(frame: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back, so that a lost executor never repeats its work."""
    path = shared_folder(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def membership_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bit for each slot that a key of ``column`` hashes to, as bytes of fixed total size.

    A set bit may also come from another key, so a join must follow.
    """
    slot = F.col(column).bitwiseAND(F.lit(FILTER_BITS - 1))
    parts = (keys.select(slot.alias("slot"))
             .groupBy(F.floor(F.col("slot") / _BITMAP_BITS).cast("int").alias("part"))
             .agg(F.bitmap_construct_agg(F.col("slot") % _BITMAP_BITS).alias("bits")).collect())
    bits = np.zeros((FILTER_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for part in parts:
        bits[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    return bits.ravel()


def may_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be among those that the filter was made of."""
    slot = keys.view(np.uint64) & np.uint64(FILTER_BITS - 1)
    return (bits[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0


def wide_filter(rows: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], bits: int,
                least: int = 1) -> np.ndarray:
    """A bit for each slot of the 64-bit ``hashes`` that occur ``least`` times (once or twice) or more in ``rows``.

    The filter has about ``bits`` bits, if a filter may have so many. Tasks
    exchange four bytes for each hash. A set bit may also come from another
    hash, so what it lets through has to be checked.
    """
    width = min(PART_BITS, max(64, 1 << (max(1, bits) // PARTS).bit_length()))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            values = np.concatenate(held)
            held.clear()
            part = (values & np.uint64(PARTS - 1)).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            keys = (values[order] >> np.uint64(10)).astype(np.uint32)
            cuts = np.searchsorted(part[order], np.arange(PARTS + 1))
            some = np.flatnonzero(np.diff(cuts))
            return pa.record_batch([pa.array(some.astype(np.int32)), pa.array(
                [keys[cuts[i]:cuts[i + 1]].tobytes() for i in some], pa.binary())], ["part", "bits"])

        for batch in batches:
            held.append(hashes(batch))
            if sum(map(len, held)) >= HELD_HASHES:
                yield flush()
        if held:
            yield flush()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []

        def bitmap() -> pa.RecordBatch:
            keys = np.frombuffer(b"".join(held), np.uint32)
            if least > 1:
                keys = np.sort(keys)
                keys = keys[1:][keys[1:] == keys[:-1]]
            held_bits = np.zeros(width, bool)
            held_bits[keys & np.uint32(width - 1)] = True
            return pa.record_batch([pa.array([part], pa.int32()),
                                    pa.array([np.packbits(held_bits, bitorder="little").tobytes()])], ["part", "bits"])

        for batch in batches:
            for at, keys in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if at != part and held:
                    yield bitmap()
                    held = []
                part = at
                held.append(keys)
        if held:
            yield bitmap()

    kind = "part int, bits binary"
    found = np.zeros((PARTS, width // 8), np.uint8)
    for row in rows.mapInArrow(deal, kind).repartition("part").sortWithinPartitions("part").mapInArrow(gather, kind).collect():
        found[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return found


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among those that the wide filter was made of."""
    slot = (hashes >> np.uint64(10)) & np.uint64(8 * bits.shape[1] - 1)
    held = bits[(hashes & np.uint64(PARTS - 1)).astype(np.int64), (slot >> np.uint64(3)).astype(np.int64)]
    return (held >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
