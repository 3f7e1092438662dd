"""Toxicity of documents: abusive words found by a learned lexicon, judged by the clause around them.

Words are looked up by their first letters, so that all endings of a word
count. Which beginnings are abusive is learned from labelled documents. A chain
of transducers (``clause_grammar``) then tells plain, aimed, denied and
reported abuse apart, and a logistic model weighs the matched clauses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from dimloom.llm.clause_grammar import CLAUSES, INSULT, OTHER, OUTCOMES, THREAT, WORDS
from dimloom.llm.words import NOT_LETTERS, Words, batch_words, mix, runs

#: Bytes of a word's beginnings that may be abusive; words up to the longest also count whole.
SHORTEST, LONGEST = 4, 12
#: Labelled documents that are read for learning, toxic and other ones, chosen evenly by a hash of their ids.
TOXIC_ROWS, OTHER_ROWS = 4_000, 16_000
#: Part of the toxic documents that an abusive word of the grammar counts as seen in, unless another document has it.
PRIOR = 0.2
#: Weight of each outcome of the grammar before any text is read, and how firmly it is held.
_WEIGHTS, _HOLD = np.array([1.0, 1.2, 0.3, 0.4]), 20.0

_STEP = np.uint64(0x9E3779B97F4A7C15)
_IS_END = np.zeros(256, bool)
_IS_END[list(b".!?;:\n")] = True


def beginnings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield words and the hash of their first letters, for each length, then of whole words."""
    size = np.minimum(ends - starts, LONGEST)
    hashes = np.zeros(len(starts), np.uint64)
    for length in range(1, LONGEST + 1):
        longer = np.flatnonzero(size >= length)
        hashes[longer] = (hashes[longer] + data[starts[longer] + length - 1] + np.uint64(1)) * _STEP
        if length >= SHORTEST and len(longer):
            yield longer, mix(hashes[longer] + np.uint64(length)).view(np.int64)
    whole = np.flatnonzero(ends - starts <= LONGEST)
    yield whole, mix(hashes[whole]).view(np.int64)


def _whole(word: str) -> int:
    """The hash of a whole word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(list(beginnings(data, np.zeros(1, np.int64), np.array([len(data)])))[-1][1][0])


@dataclass
class Lexicon:
    """Beginnings of abusive words in order of their hashes, with their evidence (log odds)."""

    keys: np.ndarray
    evidence: np.ndarray
    threats: np.ndarray

    def __post_init__(self):
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.keys & ((1 << 20) - 1)] = True

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The strongest evidence among each word's beginnings, 0 without any, and whether that is a threat."""
        found, threat = np.zeros(len(words.starts)), np.zeros(len(words.starts), bool)
        for at, hashes in beginnings(words.data, words.starts, words.ends):
            maybe = self.seen[hashes & ((1 << 20) - 1)]
            at, hashes = at[maybe], hashes[maybe]
            place = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            better = (self.keys[place] == hashes) & (self.evidence[place] > found[at])
            found[at[better]], threat[at[better]] = self.evidence[place[better]], self.threats[place[better]]
        return found, threat


_CONTEXT = {_whole(word): kind for kind, text in WORDS.items() if kind not in (INSULT, THREAT) for word in text.split()}


def _context(words: Words, low: int, high: int) -> list[str]:
    """The class of each word of a clause that isn't abusive."""
    kinds = [OTHER] * (high - low)
    *_, (at, hashes) = beginnings(words.data, words.starts[low:high], words.ends[low:high])
    for i, key in zip(at.tolist(), hashes.tolist()):
        kinds[i] = _CONTEXT.get(key, OTHER)
    return kinds


def clause_evidence(words: Words, lexicon: Lexicon) -> np.ndarray:
    """For each row and outcome of the grammar, the evidence of the clause where it is strongest."""
    found = np.zeros((len(words), len(OUTCOMES)))
    evidence, threat = lexicon.look_up(words)
    hits = np.flatnonzero(evidence)
    if not len(hits):
        return found
    stops = np.flatnonzero(_IS_END[words.data])
    rows = np.searchsorted(words.bounds, hits, "right") - 1
    clause = np.searchsorted(stops, words.starts[hits])
    edges = np.concatenate([[0], stops, [len(words.data)]])
    low = np.maximum(np.searchsorted(words.starts, edges[clause]), words.bounds[rows])
    high = np.minimum(np.searchsorted(words.starts, edges[clause + 1]), words.bounds[rows + 1])
    first = np.flatnonzero(np.diff(low, prepend=-1))
    for begin, end in zip(first.tolist(), [*first[1:].tolist(), len(hits)]):
        start, stop = int(low[begin]), int(high[begin])
        kinds = _context(words, start, stop)
        for i in hits[begin:end].tolist():
            kinds[i - start] = THREAT if threat[i] else INSULT
        total = dict.fromkeys(OUTCOMES, 0.0)
        for i, (outcome, weight) in enumerate(CLAUSES.read(kinds)):
            if outcome in total:
                total[outcome] += evidence[start + i]
            total[OUTCOMES[0]] += weight
        found[rows[begin]] = np.maximum(found[rows[begin]], list(total.values()))
    return found


@dataclass
class ToxicityModel:
    """A lexicon, and the weights of the grammar's outcomes."""

    lexicon: Lexicon
    weights: np.ndarray
    base: float

    def scores(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.weights + self.base, -30, 30)))


def _with_text(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    return documents.join(F.broadcast(chosen), "doc_id").select(F.lower("text").alias("text"), "toxic")


def _abusive_beginnings(sample: DataFrame) -> Lexicon:
    """Find beginnings that toxic documents hold much more often than others do.

    Documents that share their least run of five words are taken as copies and
    count once. A beginning must be too frequent for chance, given how many are
    tried.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, marks = [], []
            for words in batch_words(batch.column(0), NOT_LETTERS):
                pairs = list(beginnings(words.data, words.starts, words.ends))
                at = np.concatenate([np.empty(0, np.int64), *[x for x, _ in pairs]])
                keys = np.concatenate([np.empty(0, np.int64), *[x for _, x in pairs]])
                order = np.argsort(at, kind="stable")
                bounds = np.searchsorted(at[order], words.bounds)
                for row in range(len(words)):
                    own = runs(words.hashes[words.bounds[row]:words.bounds[row + 1]], 5)
                    marks.append(int(own.min().view(np.int64)) if len(own) else None)
                    held.append(np.unique(keys[order[bounds[row]:bounds[row + 1]]]).tobytes())
            yield pa.record_batch([pa.array(held, pa.binary()), pa.array(marks, pa.int64())], ["held", "mark"])

    toxic = sample.where("toxic = 1").select("text").mapInArrow(read, "held binary, mark long").toArrow().to_pylist()
    toxic = list({row["mark"]: row for row in toxic if row["mark"] is not None}.values())
    keys, counts = np.unique(np.concatenate([np.empty(0, np.int64), *[np.frombuffer(x["held"], np.int64) for x in toxic]]),
                             return_counts=True)
    known = {_whole(word): kind for kind in (INSULT, THREAT) for word in WORDS[kind].split()}
    tried = len(keys)
    keys, counts = keys[counts > 2], counts[counts > 2]
    listed = np.array(sorted(known), np.int64)
    every = np.union1d(keys, listed)
    seen = np.zeros(len(every), np.int64)
    seen[np.searchsorted(every, keys)] = counts
    shared = sample.sparkSession.sparkContext.broadcast(every)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(shared.value), np.int64), 0
        for batch in batches:
            rows += len(batch)
            for words in batch_words(batch.column(0), NOT_LETTERS):
                held = []
                for at, hashes in beginnings(words.data, words.starts, words.ends):
                    place = np.minimum(np.searchsorted(shared.value, hashes), len(shared.value) - 1)
                    same = shared.value[place] == hashes
                    owner = np.searchsorted(words.bounds, at[same], "right") - 1
                    held.append(owner * len(total) + place[same])
                if held:
                    total += np.bincount(np.unique(np.concatenate(held)) % len(total), minlength=len(total))
        place = np.flatnonzero(total)
        yield pa.record_batch([pa.array([*place.tolist(), -1]), pa.array([*total[place].tolist(), rows])], ["place", "n"])

    others = (sample.where("toxic = 0").select("text").mapInArrow(count, "place long, n long")
              .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    clean = np.zeros(len(every) + 1, np.int64)
    clean[others["place"].to_numpy()] = others["n"].to_numpy()
    clean, rows = clean[:-1], int(clean[-1])
    both, base = seen + clean, (len(toxic) + 0.5) / (len(toxic) + rows + 1)
    share = np.clip(seen / np.maximum(both, 1), 1e-9, 1 - 1e-9)
    surprise = both * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base)))
    given = np.isin(every, listed) & (clean == 0)
    odds = np.log((seen + PRIOR * len(toxic) * given + 0.5) / (len(toxic) + 1)) - np.log((clean + 0.5) / (rows + 1))
    kept = (odds > 2) & (given | (surprise > np.log(max(tried, 1)) + 3))
    threats = np.array([known.get(key) == THREAT for key in every[kept].tolist()], bool)
    return Lexicon(every[kept], odds[kept], threats)


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``doc_id`` and ``text`` of documents and ``doc_id`` and ``toxic`` (0 or 1) of labels."""
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    parts = [known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
             for toxic, rows in ((1, TOXIC_ROWS), (0, OTHER_ROWS))]
    sample = _with_text(documents, parts[0].union(parts[1]))
    lexicon = _abusive_beginnings(sample)
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [clause_evidence(words, shared.value) for words in batch_words(batch.column(0), NOT_LETTERS)]
            columns = np.concatenate([np.zeros((0, len(OUTCOMES))), *found]).T
            yield pa.record_batch([*[pa.array(x) for x in columns], batch.column(1)], [*OUTCOMES, "toxic"])

    rows = sample.mapInArrow(read, ", ".join(f"{x} double" for x in OUTCOMES) + ", toxic int").toArrow()
    evidence = np.column_stack([rows[x].to_numpy() for x in OUTCOMES])
    return ToxicityModel(lexicon, *_fit(evidence, rows["toxic"].to_numpy().astype(np.float64)))


def _fit(evidence: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weigh the outcomes by logistic regression (Newton steps), held near their first weights."""
    inputs = np.column_stack([evidence, np.ones(len(evidence))])
    first, hold = np.append(_WEIGHTS, -3.0), np.append(np.full(len(OUTCOMES), _HOLD), 1.0)
    weights = first.copy()
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (toxic - chance) - hold * (weights - first)
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.diag(hold)
        weights = weights + np.linalg.solve(curve, slope)
    return np.maximum(weights[:-1], 0), float(weights[-1])


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row, from ``text`` alone.

    Texts without abusive words, null and empty ones among them, all get the
    same low score. A column that is named ``toxicity`` already is replaced.
    """
    columns = [c for c in documents.columns if c not in ("toxicity", "_lower")]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(clause_evidence(words, shared.value.lexicon))
                     for words in batch_words(batch.column(len(columns)), NOT_LETTERS)]
            yield pa.record_batch([*batch.columns[:-1], pa.array(np.concatenate([np.empty(0), *found]))],
                                  [*columns, "toxicity"])

    kept = documents.select(*columns)
    schema = StructType([*kept.schema.fields, StructField("toxicity", DoubleType())])
    return documents.select(*columns, F.lower("text").alias("_lower")).mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of a corpus folder; a third, by a hash of the id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    return score_documents(documents, train(documents, labels)).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
