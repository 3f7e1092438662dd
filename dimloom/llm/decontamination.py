"""Training documents that contain copies, also edited ones, of benchmark items."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm.alignment import align
from dimloom.llm.tables import may_contain, membership_filter, stored
from dimloom.llm.words import NOT_LETTERS, Words, batch_words, runs

#: Words of a seed.
SEED = 3
#: Share of a full match from which a document counts as contaminated.
LEAKED = 0.5
#: Words that must match at least, or the whole item if it is shorter: a few common words in a row are no leak.
LEAST_WORDS = 7


def _row_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of all rows and the words where they start; a shorter row is one seed."""
    found, starts = [runs(words.hashes, SEED)], [np.arange(max(0, len(words.hashes) - SEED + 1))]
    sizes = np.diff(words.bounds)
    ends = np.repeat(words.bounds[1:], sizes)
    whole = starts[0] + SEED <= ends[:len(starts[0])]
    found[0], starts[0] = found[0][whole], starts[0][whole]
    for size in range(1, SEED):
        short = words.bounds[:-1][sizes == size]
        found.append(runs(words.hashes, size)[short] if len(short) else found[0][:0])
        starts.append(short)
    return np.concatenate(found).view(np.int64), np.concatenate(starts)


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in batch_words(batch.column(1), NOT_LETTERS):
            seeds, starts = _row_runs(words)
            rows = np.searchsorted(words.bounds, starts, "right") - 1
            yield pa.record_batch([batch.column(0).take(pa.array(rows + words.first)), pa.array(seeds)],
                                  ["item_id", "seed"])


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [words.hashes[i:j].tobytes() for words in batch_words(batch.column(1), NOT_LETTERS)
                 for i, j in itertools.pairwise(words.bounds)]
        yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], ["item_id", "item_words"])


def _score(text: np.ndarray, item: np.ndarray) -> tuple[float, int, int]:
    """Alignment of an item; 0 where it is too weak, without the work where too few of its words occur."""
    least = max(LEAKED, min(1.0, LEAST_WORDS / max(1, len(item))))
    if np.isin(item, text).sum() < least * len(item):
        return 0.0, 0, -1
    found = align(text, item)
    return found if found[0] >= least else (0.0, 0, -1)


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_score(np.frombuffer(text, np.uint64), np.frombuffer(item, np.uint64)) for text, item in
                 zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)]
        start = batch.column(2).to_numpy()
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array([x[0] for x in found], pa.float64()),
                               pa.array(start + np.array([x[1] for x in found], np.int64)),
                               pa.array(start + np.array([x[2] for x in found], np.int64))],
                              ["doc_id", "item_id", "score", "first_word", "last_word"])


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items that they contain at least half of.

    Returns ``doc_id``, ``item_id``, ``score`` (share of a full match, 1 for an
    exact copy; short items must match nearly whole) and the aligned words ``first_word`` to ``last_word`` of the
    document, counted in runs of letters from 0. Every run of three words of an
    item is a seed, so an edited copy is found by any run that its edits leave;
    documents are aligned around the seeds they have. Texts without letters
    match nothing; rows without an id are left out.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL")
    seeds = stored(items.mapInArrow(_item_seeds, "item_id long, seed long").distinct())
    known = context.broadcast(membership_filter(seeds, "seed"))
    whole = items.mapInArrow(_item_words, "item_id long, item_words binary")
    # Half of a full match can't span more than twice an item's words, so nothing further from a seed matters.
    margin = (whole.agg(F.max(F.octet_length("item_words"))).first()[0] or 0) // 8 * 2

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for words in batch_words(batch.column(1), NOT_LETTERS):
                seeds, starts = _row_runs(words)
                hit = may_contain(known.value, seeds)
                order = np.argsort(starts[hit], kind="stable")
                seeds, starts = seeds[hit][order], starts[hit][order]
                rows = np.searchsorted(words.bounds, starts, "right") - 1
                cuts = np.flatnonzero((np.diff(starts) > 2 * margin) | (np.diff(rows) > 0)) + 1
                groups = np.split(np.arange(len(starts)), cuts) if len(starts) else []
                low = [max(words.bounds[rows[x[0]]], starts[x[0]] - margin) for x in groups]
                high = [min(words.bounds[rows[x[0]] + 1], starts[x[-1]] + margin) for x in groups]
                yield pa.record_batch([
                    pa.array([ids[words.first + rows[x[0]]] for x in groups], pa.int64()),
                    pa.array([i - words.bounds[rows[x[0]]] for i, x in zip(low, groups, strict=True)], pa.int64()),
                    pa.array([words.hashes[i:j].tobytes() for i, j in zip(low, high, strict=True)], pa.binary()),
                    pa.array([np.unique(seeds[x]) for x in groups], pa.list_(pa.int64()))],
                    ["doc_id", "start", "words", "seeds"])

    found = stored(texts.mapInArrow(passages, "doc_id long, start long, words binary, seeds array<long>"))
    pairs = (found.select("doc_id", "start", F.explode("seeds").alias("seed")).join(seeds, "seed")
             .select("doc_id", "start", "item_id").distinct())
    scored = (pairs.join(found.select("doc_id", "start", "words"), ["doc_id", "start"]).join(whole, "item_id")
              .select("doc_id", "item_id", "start", "words", "item_words")
              .mapInArrow(_aligned, "doc_id long, item_id long, score double, first_word long, last_word long"))
    return (scored.where(F.col("score") >= LEAKED).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("score", "first_word", "last_word")).alias("best"))
            .select("doc_id", "item_id", "best.*"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All leaks of the benchmark into the documents of a corpus folder."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"),
                        spark.read.parquet(f"{folder}/benchmark.parquet"))


def uncontaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain benchmark items; a hash of the text stands in for a missing id."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    leaks = (contaminated(documents.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
             .select(F.col("doc_id").alias("leaky")).distinct())
    return documents.join(leaks, key == leaks["leaky"], "left_anti")
