"""Exact near-duplicate search among embeddings by a metric range join.

Angles are a metric. Every vector belongs to the cell of its nearest pivot.
If two vectors lie within the search angle ``r``, the triangle inequality
bounds how far one can be from the pivot of the other's cell; a vector is
copied to all cells within that bound, and each cell is joined on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm.components import components
from dimloom.llm.tables import stored

#: Cosine from which two vectors are linked.
LINKED = 0.9
PIVOTS = 16
#: Vectors that pivots are chosen from, and vectors of a cell that one task compares with the others.
PIVOT_ROWS, PART_ROWS = 2048, 4096
_SLACK = 1e-6


def _unit(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of length 1; shorter ones end in zeros, and those without a direction are all zeros."""
    sizes = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, int)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    table = np.zeros((len(column), width))
    owner = np.repeat(np.arange(len(column)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    table[owner, place] = values
    table[~np.isfinite(table).all(1)] = 0
    table /= np.maximum(np.abs(table).max(1, initial=0), 1e-300)[:, None]
    length = np.linalg.norm(table, axis=1)
    return table / np.where(length > 0, length, 1)[:, None]


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Pivots that lie far apart: each is the vector farthest from those before it."""
    if not len(sample):
        return sample
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < min(PIVOTS, len(sample)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def _reached(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row that each row and each column reaches by links; all of them have one."""
    root = np.arange(len(linked))
    while True:
        across = np.where(linked, root[:, None], len(root)).min(0)
        least = np.minimum(root, np.where(linked, across[None, :], len(root)).min(1))
        if (least == root).all():
            return root, across
        root = least


def vector_links(vectors: DataFrame, linked: float = LINKED) -> DataFrame:
    """Link vectors with a cosine of at least ``linked``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not read.
    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id that links reach, itself
    included) and ``kept`` (whether that is its own id). Vectors that are
    null, zero, or hold null or non-finite numbers link with nothing.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    usable = (F.col("embedding").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    rows = stored(rows.withColumn("set", F.when(F.coalesce(usable, F.lit(False)),
                                                F.sha2(F.to_json(F.array("embedding")), 256))))
    # Equal vectors are one row with their number as weight.
    classes = stored(rows.where("`set` IS NOT NULL").groupBy("set").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("embedding").alias("embedding")))
    width = classes.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = classes.orderBy(F.xxhash64("id")).limit(PIVOT_ROWS).select("embedding").toArrow()
    pivots = choose_pivots(_unit(sample["embedding"].combine_chunks(), width)) if len(sample) else np.zeros((1, width))
    reach = math.acos(linked) + _SLACK

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = np.arccos(np.clip(_unit(batch.column(2), width) @ pivots.T, -1, 1))
            flat = pa.array(angles.ravel())
            starts = pa.array(np.arange(len(angles) + 1, dtype=np.int32) * len(pivots))
            yield pa.record_batch([*batch.columns, pa.array(angles.argmin(1)), pa.array(angles.min(1, initial=9)),
                                   pa.ListArray.from_arrays(starts, flat)],
                                  ["id", "weight", "embedding", "home", "angle", "angles"])

    kind = classes.schema["embedding"].dataType.simpleString()
    placed = stored(classes.select("id", "weight", "embedding").mapInArrow(
        place, f"id long, weight long, embedding {kind}, home long, angle double, angles array<double>"))
    cells = {r["home"]: (r["n"], r["radius"]) for r in
             placed.groupBy("home").agg(F.count("*").alias("n"), F.max("angle").alias("radius")).collect()}
    parts = {k: -(-n // PART_ROWS) for k, (n, _) in cells.items()}

    def visits(cell: int) -> F.Column:
        """Whether a vector of a later cell may have a partner in this one."""
        angle = F.element_at("angles", cell + 1)
        near = (angle <= cells[cell][1] + reach) & (angle - F.col("angle") <= 2 * reach)
        return (F.col("home") == cell) | ((F.col("home") > cell) & near)

    tasks = F.array(*[F.struct(F.lit(k).alias("cell"), F.lit(part).alias("part"), visits(k).alias("in"))
                      for k in sorted(cells) for part in range(parts[k])]) if cells else None
    if tasks is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    own_part = F.pmod(F.xxhash64("id"), F.element_at(F.create_map(*[F.lit(int(x)) for kv in parts.items() for x in kv]),
                                                     F.col("home").cast("int")))
    dealt = (placed.withColumn("own", own_part).withColumn("task", F.explode(F.filter(tasks, lambda x: x["in"])))
             .withColumn("guest", (F.col("task.cell") != F.col("home")) | (F.col("task.part") != F.col("own")))
             .select("task.cell", "task.part", "guest", "id", "weight", "embedding", "home")
             .repartition("cell", "part").sortWithinPartitions("cell", "part", "guest", "id"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the vectors of a part, which come first, with themselves and with all guests."""
        key, ids, weights, table, sums = None, np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, width)), None
        names = ["a", "b", "n"]
        for batch in batches:
            tags = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            guest = batch.column(2).to_numpy(zero_copy_only=False)
            fresh, fresh_ids, fresh_weights = _unit(batch.column(5), width), *[batch.column(i).to_numpy() for i in (3, 4)]
            same_cell = batch.column(6).to_numpy() == tags[:, 0]
            cuts = np.flatnonzero((np.diff(tags, axis=0) != 0).any(1) | np.diff(guest)) + 1
            for piece in np.split(np.arange(len(tags)), cuts):
                if not len(piece):
                    continue
                if key != tuple(tags[piece[0]]):
                    if sums is not None and sums.any():
                        yield pa.record_batch([pa.array(ids), pa.array(ids), pa.array(sums)], names)
                    key, ids, weights, table, sums = tuple(tags[piece[0]]), ids[:0], weights[:0], table[:0], None
                if not guest[piece[0]]:
                    ids, weights = np.append(ids, fresh_ids[piece]), np.append(weights, fresh_weights[piece])
                    table = np.concatenate([table, fresh[piece]])
                    sums = np.zeros(len(ids), np.int64) if sums is None else np.append(sums, np.zeros(len(piece), np.int64))
                for some in np.array_split(piece, -(-len(piece) // 512)) if len(ids) else []:
                    close = table @ fresh[some].T >= linked
                    # Within a cell a pair meets twice, so only the larger id looks for the smaller one.
                    close &= ~same_cell[some][None, :] | (ids[:, None] < fresh_ids[some][None, :])
                    if close.any():
                        sums += close @ fresh_weights[some]
                        mine, theirs = np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0))
                        close = close[np.ix_(mine, theirs)]
                        root, guest_root = _reached(close)
                        yield pa.record_batch([
                            pa.array(np.append(fresh_ids[some][theirs], ids[mine])),
                            pa.array(ids[mine][np.append(guest_root, root)]),
                            pa.array(np.append(weights[mine] @ close, np.zeros(len(mine), np.int64)))], names)
        if sums is not None and sums.any():
            yield pa.record_batch([pa.array(ids), pa.array(ids), pa.array(sums)], names)

    found = stored(dealt.mapInArrow(join, "a long, b long, n long"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    roots = components(found.select("a", "b")).withColumnRenamed("node", "id")
    result = classes.select("set", "id", "weight").join(counts, "id", "left").join(roots, "id", "left")
    return (rows.select("vec_id", "set").join(result, "set", "left")
            .select("vec_id", F.coalesce(F.col("weight") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).alias("n_links"),
                    F.coalesce("root", "id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links among all embeddings of a corpus folder."""
    return vector_links(spark.read.parquet(f"{folder}/embeddings.parquet"))
