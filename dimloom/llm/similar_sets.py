"""Exact search for texts whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

The table of texts by word runs is a sparse matrix ``A``; the number of runs
that two texts share is an element of ``A`` times its transpose. The search
computes that product only where it can reach the similarity:

1. Columns are ordered by rarity. Two similar sets share a column among the
   first fifth of their columns, so only those are exchanged. Most of them
   occur in one set alone; a filter leaves those where they are.
2. The shared columns of pairs are counted. With the sizes of both sets the
   count bounds what the pair can share in all; pairs below are dropped. Each
   column first pairs one row with all others, and then only those rows that
   this did not tie together.
3. Texts that are tied by the remaining pairs form groups. Each group gets
   its full sets and the product, by blocks of rows and columns.

Texts with equal sets are one row of the matrix. A column that many rows have
among their rarest lists no pairs: its rows are compared by blocks, on all of
their rarest columns if their sizes allow it, and only a tree of the remaining
pairs is kept. Columns with mostly the same rows are compared together.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.components import components
from dimloom.llm.tables import may_contain, may_hold, membership_filter, stored, wide_filter
from dimloom.llm.words import Words, mix, runs, split, text_slices

#: Similar means 100 * shared >= SIMILAR * united.
SIMILAR = 80
#: Words of a run.
RUN = 5
#: Counters of the frequency summary, 2 MB whatever the size of the corpus.
COUNTERS = 1 << 19
#: A column lists its pairs up to this number of rows; more are compared by blocks.
LISTED_ROWS = 32
#: Tasks that the rows of one crowded column are spread over.
SALTS = 8
#: Pairs that are held before they are counted.
HELD_PAIRS = 1 << 19
#: Up to this number, the members of all groups are sent to every task; more are exchanged.
SENT_MEMBERS = 1 << 18
#: Rows and set elements of a block of the product.
BLOCK_ROWS, BLOCK_ELEMENTS = 1024, 1 << 20

_LINE_FEED = 10


def _units(column: pa.Array, by_line: bool) -> Iterator[tuple[np.ndarray, np.ndarray, Words]]:
    """Yield (row, line number, words) for whole texts or for their lines."""
    for first, data, offsets in text_slices(column):
        if not by_line:
            rows = np.arange(first, first + len(offsets) - 1)
            yield rows, np.zeros(len(rows), np.int32), split(first, data, offsets)
            continue
        feeds = np.flatnonzero(data == _LINE_FEED) + 1
        before = np.searchsorted(feeds, offsets, "right")
        lines = np.diff(before) + 1
        text = np.repeat(np.arange(len(lines)), lines)
        number = np.arange(len(text)) - np.repeat(np.cumsum(lines) - lines, lines)
        starts = np.full(len(text) + 1, offsets[-1])
        starts[:-1][number == 0] = offsets[:-1]
        starts[:-1][number > 0] = feeds
        yield first + text, number.astype(np.int32), split(first, data, starts)


def _unit_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All runs of every unit as (unit, hash).

    A unit of fewer than five words has one run of them all, one without
    words has none.
    """
    sizes = np.diff(words.bounds)
    found, owners = [runs(words.hashes, RUN)], []
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(found[0])) + RUN <= words.bounds[1:][owner[:len(found[0])]]
    found[0], owners = found[0][inside], [owner[:len(inside)][inside]]
    for size in range(1, RUN):
        short = np.flatnonzero(sizes == size)
        if len(short):
            found.append(runs(words.hashes, size)[words.bounds[short]])
            owners.append(short)
    return np.concatenate(owners), np.concatenate(found)


def _sets(words: Words, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of every unit as (unit, column), sorted; columns order by rarity."""
    owner, values = _unit_runs(words)
    level = levels[(values & np.uint64(COUNTERS - 1)).astype(np.int64)]
    values = (level << np.uint64(57)) | (values >> np.uint64(7))
    order = np.argsort(values)
    order = order[np.argsort(owner[order].astype(np.uint16 if len(words) < 65536 else np.int64), kind="stable")]
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], values[new]


def _set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set: its size and the sum of its hashed elements."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def frequency_levels(texts: DataFrame, by_line: bool) -> np.ndarray:
    """How far the columns of each counter rise above the usual frequency, counted over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for _, _, words in _units(batch.column(0), by_line):
                _, values = _unit_runs(words)
                total += np.bincount((values & np.uint64(COUNTERS - 1)).astype(np.int64),
                                     minlength=COUNTERS).astype(np.uint32)
        parts = total.reshape(64, -1)
        yield pa.record_batch([pa.array(range(64), pa.int32()), pa.array([x.tobytes() for x in parts])],
                              ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.uint64)
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()],
                                                                         pa.binary())], ["part", "counts"])

    kind = "part int, counts binary"
    total = np.zeros((64, COUNTERS // 64), np.float64)
    summed = texts.select("text").mapInArrow(count, kind).repartition(16, "part").mapInArrow(add, kind)
    for row in summed.collect():
        total[row["part"]] = np.frombuffer(row["counts"], np.uint64)
    # Rare columns fill all counters about evenly; what rises above their spread is a frequent column.
    middle, high = np.percentile(total, [50, 84])
    above = (total.ravel() - middle) / max(1.0, high - middle)
    return np.clip(2 * np.log2(np.maximum(above, 1)), 0, 60).astype(np.uint64)


def text_sets(texts: DataFrame, by_line: bool, levels: np.ndarray) -> DataFrame:
    """One row per unit: its text's ``id``, ``line``, set (``set_id``, ``size``) and rarest columns.

    A task lists the columns of a set once, however many copies it meets.
    """
    levels = texts.sparkSession.sparkContext.broadcast(levels)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed: set[int] = set()
        for batch in batches:
            ids = batch.column(0)
            for rows, lines, words in _units(batch.column(1), by_line):
                owner, values = _sets(words, levels.value)
                sizes = np.bincount(owner, minlength=len(rows))
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                set_ids = _set_ids(values, bounds)
                first = np.ones(len(rows), bool)
                for i, x in enumerate(set_ids.tolist()):
                    if x in listed:
                        first[i] = False
                    else:
                        listed.add(x)
                if len(listed) > 1 << 20:
                    listed.clear()
                prefix = np.where(first & (sizes > 0), sizes - -(-SIMILAR * sizes // 100) + 1, 0)
                keep = np.arange(len(values)) - bounds[:-1][owner] < prefix[owner]
                starts = np.concatenate([[0], 8 * np.cumsum(prefix)]).astype(np.int32)
                columns = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(starts), pa.py_buffer(values[keep])])
                yield pa.record_batch([
                    ids.take(pa.array(rows)), pa.array(lines), pa.array(set_ids), pa.array(sizes.astype(np.int32)),
                    columns],
                    ["id", "line", "set_id", "size", "columns"])

    return texts.select("id", "text").mapInArrow(
        sign, "id long, line int, set_id long, size int, columns binary")


def _column_rows(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The rows of all columns that have several, over input sorted by column and row.

    A crowded column, one of more than ``most`` rows, gives a record for each row. Of the others, those with
    ``width`` rows are together: ``lists`` has the rows, sizes and most matches of each, equal lists once, and
    ``counts`` the number of columns with that list.
    """
    pending: dict[int, list[np.ndarray]] = {}

    def record(column: pa.Array, width: int, lists: bytes | None = None, counts: bytes | None = None,
               set_id: pa.Array | None = None, size: pa.Array | None = None) -> pa.RecordBatch:
        n = len(column)
        return pa.record_batch([
            column, pa.nulls(n, pa.int64()) if set_id is None else set_id, pa.nulls(n, pa.int64()) if size is None else size,
            pa.array([width] * n, pa.int32()), pa.array([lists] * n, pa.binary()), pa.array([counts] * n, pa.binary())],
            ["column", "set_id", "size", "width", "lists", "counts"])

    def flush() -> Iterator[pa.RecordBatch]:
        for width, held in pending.items():
            lists = np.concatenate(held)
            _, first, counts = np.unique(mix(lists[:, :, 0].view(np.uint64)).sum(1), return_index=True, return_counts=True)
            yield record(pa.nulls(1, pa.int64()), width, lists[first].tobytes(), counts.astype(np.int64).tobytes())
        pending.clear()

    rest, crowded = np.empty((0, 4), np.int64), None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            fresh = np.column_stack([batch.column(i).to_numpy() for i in range(4)]).astype(np.int64)
            rest = np.concatenate([rest, fresh])
        if not len(rest):
            continue
        new = np.ones(len(rest), bool)
        new[1:] = (rest[1:, 0] != rest[:-1, 0]) | (rest[1:, 1] != rest[:-1, 1])
        rest = rest[new]
        heads = np.flatnonzero(np.concatenate([[True], rest[1:, 0] != rest[:-1, 0]]))
        sizes = np.diff(np.append(heads, len(rest)))
        # The last column may go on in the next batch, unless it is crowded already.
        done = sizes > most
        done[:-1] = True
        if batch is None:
            done[-1] = True
        many = (sizes > most) | (rest[heads, 0] == crowded)
        if many.any():
            rows = rest[np.repeat(many, sizes)]
            yield record(pa.array(rows[:, 0]), 0, set_id=pa.array(rows[:, 1]), size=pa.array(rows[:, 2]))
            crowded = rest[heads[many][-1], 0]
        for size in np.unique(sizes[done & ~many & (sizes > 1)]).tolist():
            starts = heads[done & ~many & (sizes == size)]
            pending.setdefault(size, []).append(rest[starts[:, None] + np.arange(size), 1:])
        rest = rest[:0] if done[-1] or many[-1] else rest[heads[-1]:]
        if sum(x.size for held in pending.values() for x in held) > 3 * HELD_PAIRS:
            yield from flush()
    yield from flush()


def _pair_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a.view(np.uint64)) + b.view(np.uint64)


def _shared_columns(batches: Iterator[pa.RecordBatch], asked: np.ndarray | None = None,
                    apart: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Count the columns that pairs of rows share, given lists of the rows of columns.

    Without filters, only the first row of each list is paired with the others. With ``asked``, the pairs that this
    filter holds are counted where neither row is the first. With ``apart``, a filter of the pairs that cannot be
    similar, all others are counted instead, but for two rows that are both tied to the first one.
    """
    pending: list[np.ndarray] = []

    def flush() -> Iterator[pa.RecordBatch]:
        if pending:
            pairs = np.concatenate(pending)
            pending.clear()
            _, first, which = np.unique(_pair_hashes(pairs[:, 0].copy(), pairs[:, 1].copy()),
                                        return_index=True, return_inverse=True)
            shared = np.bincount(which, pairs[:, 4]).astype(np.int64)
            yield pa.record_batch([pa.array(pairs[first, i]) for i in range(4)] + [pa.array(shared)],
                                  ["a", "b", "size_a", "size_b", "shared"])

    def fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether the sizes of two rows, and the most columns that each can share, allow them to be similar."""
        least, most = np.minimum(x, y), np.maximum(x[..., 0], y[..., 0])
        bound = least[..., 1] + _beyond(most)
        return (100 * least[..., 0] >= SIMILAR * most) & (bound * (100 + SIMILAR) >= SIMILAR * (x[..., 0] + y[..., 0]))

    for batch in batches:
        for width, lists, counts in zip(*[batch.column(i).to_pylist() for i in range(3)], strict=True):
            lists, counts = np.frombuffer(lists, np.int64).reshape(-1, width, 3), np.frombuffer(counts, np.int64)
            left, right = np.triu_indices(width, 1)
            left, right = (x[(left == 0) == (asked is None)] for x in (left, right))
            step = max(1, HELD_PAIRS // max(1, len(left)))
            for i in range(0, len(lists) if len(left) else 0, step):
                ids, sizes = lists[i:i + step, :, 0], lists[i:i + step, :, 1:]
                wanted = fit(sizes[:, left], sizes[:, right])
                if apart is not None:
                    hashes = _pair_hashes(np.repeat(ids[:, 0], width), ids.ravel()).reshape(ids.shape)
                    tied = fit(sizes[:, :1], sizes) & ~may_hold(apart, hashes)
                    wanted &= ~(tied[:, left] & tied[:, right])
                row, pair = np.nonzero(wanted)
                x, y = left[pair], right[pair]
                if asked is not None:
                    some = may_hold(asked, _pair_hashes(ids[row, x], ids[row, y])) == (apart is None)
                    row, x, y = row[some], x[some], y[some]
                pending.append(np.column_stack([ids[row, x], ids[row, y], sizes[row, x, 0], sizes[row, y, 0], counts[i + row]]))
                if sum(map(len, pending)) > HELD_PAIRS:
                    yield from flush()
    yield from flush()


def _beyond(size: np.ndarray | F.Column) -> np.ndarray | F.Column:
    """How many columns a set has after its rarest ones."""
    ceil = F.ceil if isinstance(size, F.Column) else np.ceil
    return ceil(size * SIMILAR / 100) - 1


def _able(block: Block) -> pa.RecordBatch:
    """Tie the sets of a crowded column that their rarest columns still allow to be similar."""
    sizes = np.array(block.sizes, np.int64)
    bound = block.overlaps() + np.maximum(_beyond(sizes)[:, None], _beyond(sizes)[None, :])
    able = bound * (100 + SIMILAR) >= SIMILAR * (sizes[:, None] + sizes[None, :])
    able &= 100 * np.minimum(sizes[:, None], sizes[None, :]) >= SIMILAR * np.maximum(sizes[:, None], sizes[None, :])
    return spanning_links(np.array(block.set_ids), able)


def _bundled(crowds: DataFrame) -> DataFrame:
    """Turn the rows of crowded columns into groups to compare: ``root``, ``set_id``, ``size``.

    A column is cut where the next larger set is too large to be similar, and
    rows that are left alone go. Columns that have most of their rows in common
    are merged: they mostly agree in the rows with the least hashes. A merged
    group has all rows of its columns, so it still brings together every pair
    that shares one of them, but once instead of once for each column.
    """
    # Bands of sizes are few, whatever the number of rows.
    band = F.floor(F.log(F.col("size").cast("double")) * 8).cast("int")
    crowds = crowds.withColumn("band", band)
    by_size = Window.partitionBy("column").orderBy("band")
    apart = F.coalesce(F.lag("most").over(by_size) * 100 < F.col("least") * SIMILAR, F.lit(False))
    cuts = (crowds.groupBy("column", "band").agg(F.min("size").cast("long").alias("least"),
                                                 F.max("size").cast("long").alias("most"))
            .withColumn("apart", apart.cast("int"))
            .select("column", "band", F.sum("apart").over(by_size).alias("part")))
    parted = stored(crowds.join(cuts, ["column", "band"]).select("column", "part", "set_id", "size"))
    least = [F.min(F.xxhash64("set_id", F.lit(seed))) for seed in range(2)]
    roots = (parted.groupBy("column", "part").agg(F.xxhash64(*least).alias("root"), F.count("*").alias("rows"))
             .where("rows > 1").drop("rows"))
    # The rows of one column are spread over several tasks.
    roots = roots.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = parted.withColumn("salt", F.pmod(F.xxhash64("set_id"), F.lit(SALTS)).cast("int"))
    return stored(salted.join(roots, ["column", "part", "salt"])
                  .groupBy("root", "set_id").agg(F.max("size").alias("size")))


def shared_columns(listed: DataFrame, matches: bool = False) -> DataFrame:
    """The rarest columns of all sets (``column``, ``set_id``, ``size``) without nearly all that only one set has.

    With ``matches``, a column of that name tells how many columns of the set remain, so the most that it can share.
    """

    def bounds(batch: pa.RecordBatch) -> np.ndarray:
        column = batch.column(0)
        return np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]

    def values(batch: pa.RecordBatch) -> np.ndarray:
        ends = bounds(batch)
        return np.frombuffer(batch.column(0).buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]].view(np.uint64)

    columns = listed.select("columns", "set_id", "size")
    # A fifth of all columns are listed, and few of them occur again.
    count = (listed.agg(F.sum("size")).first()[0] or 0) // 5
    repeated = listed.sparkSession.sparkContext.broadcast(wide_filter(columns.select("columns"), values, count, 2))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = values(batch)
            keep = may_hold(repeated.value, found)
            owner = np.repeat(np.arange(len(batch)), np.diff(bounds(batch)) // 8)[keep]
            most = np.bincount(owner, minlength=len(batch)).astype(np.int32)[owner]
            owner = pa.array(owner)
            yield pa.record_batch([pa.array(found[keep].view(np.int64)), batch.column(1).take(owner),
                                   batch.column(2).take(owner), pa.array(most)], ["column", "set_id", "size", "matches"])

    found = columns.mapInArrow(rows, "column long, set_id long, size int, matches int")
    return found if matches else found.drop("matches")


def candidate_groups(sets: DataFrame) -> DataFrame:
    """Group sets whose rarest columns allow the similarity: ``set_id`` and ``root``."""
    listed = sets.where(F.length("columns") > 0)
    most, kind = LISTED_ROWS, "a long, b long, size_a long, size_b long, shared long"
    found = stored(shared_columns(listed, matches=True).repartition("column").sortWithinPartitions("column", "set_id")
                   .mapInArrow(lambda batches: _column_rows(batches, most),
                               "column long, set_id long, size long, width int, lists binary, counts binary"))
    lists = found.where("width > 0").select("width", "lists", "counts")

    def summed(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a", "b").agg(
            F.max("size_a").alias("size_a"), F.max("size_b").alias("size_b"), F.sum("shared").alias("shared"))

    bound = F.col("shared") + F.greatest(_beyond(F.col("size_a")), _beyond(F.col("size_b")))
    able = bound * (100 + SIMILAR) >= (F.col("size_a") + F.col("size_b")) * SIMILAR

    def unlike(pairs: DataFrame) -> np.ndarray:
        pairs = pairs.where(~able).select("a", "b")
        return wide_filter(pairs, lambda batch: _pair_hashes(batch.column(0).to_numpy(), batch.column(1).to_numpy()),
                           32 * pairs.count())

    # Near copies are tied through the first row of their columns, so large groups don't list all their pairs.
    context, several = sets.sparkSession.sparkContext, lists.where("width > 2")
    pairs = stored(summed(lists.mapInArrow(_shared_columns, kind)))
    asked = context.broadcast(unlike(pairs))
    pairs = stored(summed(pairs.union(several.mapInArrow(lambda batches: _shared_columns(batches, asked.value), kind))))
    apart = context.broadcast(unlike(pairs))
    pairs = summed(pairs.union(several.mapInArrow(
        lambda batches: _shared_columns(batches, asked.value, apart.value), kind)))

    crowds = _bundled(found.where("width = 0").select("column", "set_id", F.col("size").cast("int").alias("size")))
    wanted = sets.sparkSession.sparkContext.broadcast(membership_filter(crowds, "set_id"))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(wanted.value, batch.column(0).to_numpy())))

    elements = listed.select("set_id", F.col("columns").alias("elements")).mapInArrow(rarest, "set_id long, elements binary")
    crowds = crowds.withColumns({"id": F.col("set_id"), "line": F.lit(0)})
    crowded = _by_blocks(crowds, elements, ["set_id"], _able, "a long, b long")
    return components(pairs.where(able).select("a", "b").union(crowded)).withColumnsRenamed({"node": "set_id"})


def _overlaps(owner: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Shared elements of all pairs of ``count`` sets: a sparse product, by blocks of columns."""
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], column[common]
    if len(column):
        column = np.cumsum(np.concatenate([[True], column[1:] != column[:-1]])) - 1
    shared = np.zeros((count, count), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    width = min(columns, max(64, (1 << 22) // count))
    for start in range(0, columns, max(1, width)):
        low, high = np.searchsorted(column, [start, start + width])
        block = np.zeros((count, width), np.float32)
        block[owner[low:high], column[low:high] - start] = 1
        shared += block @ block.T
    return shared


@dataclass
class Block:
    """Sets that one piece of work compares, in the order of their first places."""

    ids: list[int] = field(default_factory=list)
    set_ids: list[int] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    elements: list[np.ndarray] = field(default_factory=list)

    def overlaps(self) -> np.ndarray:
        """How many of the given elements each pair shares."""
        owner = np.repeat(np.arange(len(self.elements)), [len(x) for x in self.elements])
        return np.rint(_overlaps(owner, np.concatenate(self.elements), len(self.elements))).astype(np.int64)

    def similar(self) -> np.ndarray:
        """Which pairs of whole sets are similar, as a square matrix without its diagonal."""
        sizes = np.array(self.sizes, np.int64)
        linked = (100 + SIMILAR) * self.overlaps() >= SIMILAR * (sizes[:, None] + sizes[None, :])
        np.fill_diagonal(linked, False)
        return linked


def spanning_links(names: np.ndarray, linked: np.ndarray) -> pa.RecordBatch:
    """Tie every row of a block to the first row that it reaches by links."""
    root = np.arange(len(names))
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], len(names)).min(1))
        least = least[least]
        if (least == root).all():
            break
        root = least
    tied = root != np.arange(len(names))
    return pa.record_batch([pa.array(names[tied]), pa.array(names[root[tied]])], ["a", "b"])


def _by_blocks(members: DataFrame, elements: DataFrame, on: list[str],
               judge: Callable[[Block], pa.RecordBatch], schema: str) -> DataFrame:
    """Bring the elements of each group's members together and let ``judge`` compare them.

    A large group is cut into blocks, and each pair of blocks is one piece of
    work, so no task holds a whole group.
    """
    blocks = members.groupBy("root").agg(F.greatest(F.ceil(F.count("*") / BLOCK_ROWS),
                                                    F.ceil(F.sum("size") / BLOCK_ELEMENTS)).alias("blocks"))
    # Block pairs (x, y) with x <= y: each member goes to those that hold its own block.
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    placed = members.join(blocks, "root").withColumn("own", own)
    if members.count() <= SENT_MEMBERS:
        # The elements are far larger, and are exchanged once less.
        placed = F.broadcast(placed)
    dealt = (elements.join(placed, on)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("root", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"),
                     "id", "line", "set_id", "size", "elements")
             .repartition("root", "x", "y").sortWithinPartitions("root", "x", "y", "id", "line"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block = None, Block()
        for batch in batches:
            parts = [batch.column(i).to_pylist() for i in (0, 1, 2, 3, 5, 6, 7)]
            for root, x, y, own_id, set_id, size, values in zip(*parts, strict=True):
                if (root, x, y) != key:
                    if len(block.ids) > 1:
                        yield judge(block)
                    key, block = (root, x, y), Block()
                if block.set_ids[-1:] != [set_id]:
                    block.ids.append(own_id)
                    block.set_ids.append(set_id)
                    block.sizes.append(size)
                    block.elements.append(np.frombuffer(values, np.uint64))
        if len(block.ids) > 1:
            yield judge(block)

    return dealt.mapInArrow(compare, schema)


def compare_groups(texts: DataFrame, by_line: bool, levels: np.ndarray, firsts: DataFrame, groups: DataFrame,
                   judge: Callable[[Block], pa.RecordBatch], schema: str) -> DataFrame:
    """Give the whole sets of each group to ``judge``, by blocks.

    ``firsts`` has the first place (``id``, ``line``) of each ``set_id``.
    """
    context = texts.sparkSession.sparkContext
    levels = context.broadcast(levels)
    members = stored(firsts.join(groups, "set_id"))
    wanted = context.broadcast((membership_filter(members, "id"), membership_filter(members, "set_id")))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id, by_set = wanted.value
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(by_id, batch.column(0).to_numpy())))
            ids = batch.column(0).to_numpy()
            for rows, lines, words in _units(batch.column(1), by_line):
                owner, values = _sets(words, levels.value)
                bounds = np.searchsorted(owner, np.arange(len(rows) + 1))
                take = np.flatnonzero(may_contain(by_set, _set_ids(values, bounds)) & (np.diff(bounds) > 0))
                yield pa.record_batch([
                    pa.array(ids[rows[take]]), pa.array(lines[take]),
                    pa.array([values[bounds[i]:bounds[i + 1]].tobytes() for i in take], pa.binary())],
                    ["id", "line", "elements"])

    elements = texts.select("id", "text").mapInArrow(whole_sets, "id long, line int, elements binary")
    return _by_blocks(members, elements, ["id", "line"], judge, schema)


def first_places(sets: DataFrame) -> DataFrame:
    """The first text and line of each set that has elements: ``set_id``, ``id``, ``line``, ``size``."""
    return (sets.where("size > 0").groupBy("set_id")
            .agg(F.min(F.struct("id", "line")).alias("place"), F.max("size").alias("size"))
            .select("set_id", "place.id", "place.line", "size"))
