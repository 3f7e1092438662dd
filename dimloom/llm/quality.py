"""Quality grades of documents by ordinal regression on hashed text.

Grades are ordered: 0 abusive, 1 junk, 2 good. One weight vector scores a text
and ordered thresholds cut the score into grades (a cumulative-link model), so
``P(grade > k) = sigmoid(score - threshold[k])``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from dimloom.llm.words import NOT_LETTERS, Words, mix, batch_words

WEIGHTS = 1 << 18
#: Labelled documents that the model is fitted on, chosen evenly by a hash of their ids.
FIT_ROWS = 20_000
GRADES = 3
_MARKS = np.frombuffer(b"|#$%&*!@<>{}=_~^+\\/[]0123456789", np.uint8)


def _features(words: Words, row: int) -> np.ndarray:
    """Slots of a text's features: its distinct words, and how common marks, capitals and repeats are."""
    low, high = words.bounds[row], words.bounds[row + 1]
    hashes = words.hashes[low:high]
    data = words.data[words.offsets[row]:words.offsets[row + 1]]
    counts = np.bincount(data, minlength=256)
    shares = [*counts[_MARKS], counts[65:91].sum(), *[(hashes[i:] == hashes[:-i]).sum() for i in (1, 2)]]
    totals = [max(1, len(data))] * (len(_MARKS) + 1) + [max(1, len(hashes))] * 2
    level = np.log2(np.maximum(np.array(shares) / totals, 2.0 ** -12)).astype(np.int64) + 12
    shape = mix((np.arange(len(level)) * 64 + level + 1).astype(np.uint64))[level > 0]
    return np.unique(np.concatenate([hashes, shape]) & np.uint64(WEIGHTS - 1)).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """Shared weights and ascending thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: list[np.ndarray]) -> np.ndarray:
        """``P(grade > k)`` for each text and threshold."""
        scores = np.array([self.weights[x].sum() for x in features], np.float64)
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def fit(features: list[np.ndarray], grades: np.ndarray, steps: int = 900, rate: float = 0.1,
        shrink: float = 2e-4) -> OrdinalModel:
    """Maximise the likelihood of the grades by about ``steps`` adaptive gradient steps.

    ``shrink`` pulls weights without evidence to exactly 0, so that the many
    neutral words of a long text do not add up to a grade.
    """
    weights, squares = np.zeros(WEIGHTS), np.full(WEIGHTS, 1e-6)
    share = [np.clip((grades > k).mean() if len(grades) else 0.5, 1e-3, 1 - 1e-3) for k in range(GRADES - 1)]
    thresholds = np.log(1 / np.array(share) - 1) + np.arange(GRADES - 1) * 1e-3
    squares_t = np.full(GRADES - 1, 1e-2)
    order = np.random.default_rng(0)
    parts = max(1, len(grades) // 256)
    for _ in range(-(-steps // parts) if len(grades) else 0):
        for rows in np.array_split(order.permutation(len(grades)), parts):
            sizes = [len(features[i]) for i in rows]
            slots = np.concatenate([features[i] for i in rows])
            owner = np.repeat(np.arange(len(rows)), sizes)
            scores = np.bincount(owner, weights[slots], len(rows))
            above = np.column_stack([np.ones(len(rows)), _sigmoid(scores[:, None] - thresholds), np.zeros(len(rows))])
            at = np.arange(len(rows)), grades[rows]
            upper, lower = above[at], above[at[0], at[1] + 1]
            chance = np.maximum(upper - lower, 1e-9)
            pull = (upper * (1 - upper) - lower * (1 - lower)) / chance
            slopes = np.bincount(slots, pull[owner], WEIGHTS) / len(rows)
            squares += slopes ** 2
            speed = rate / np.sqrt(squares)
            weights += speed * slopes
            seen = slopes != 0
            weights[seen] = np.sign(weights[seen]) * np.maximum(np.abs(weights[seen]) - speed[seen] * shrink, 0)
            push = np.zeros(GRADES - 1)
            for k in range(GRADES - 1):
                slope = above[:, k + 1] * (1 - above[:, k + 1]) / chance
                push[k] = (slope * (grades[rows] == k)).sum() - (slope * (grades[rows] == k + 1)).sum()
            push /= len(rows)
            squares_t += push ** 2
            thresholds = np.maximum.accumulate(thresholds + rate * push / np.sqrt(squares_t))
    return OrdinalModel(weights, thresholds)


def graded(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``grade`` of labelled documents: 0 if toxic, else 1 if poor, else 2."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    return (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
            .groupBy("doc_id").agg(F.min(grade).alias("grade")))


def train(documents: DataFrame, grades: DataFrame, rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit the model on at most ``rows`` of the graded documents."""
    sample = F.broadcast(grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_features(words, i).tobytes() for words in batch_words(batch.column(0), NOT_LETTERS)
                     for i in range(len(words))]
            yield pa.record_batch([pa.array(found, pa.binary()), batch.column(1)], ["features", "grade"])

    encoded = (documents.select("doc_id", "text").join(sample, "doc_id").select("text", "grade")
               .mapInArrow(encode, "features binary, grade int").toArrow())
    features = [np.frombuffer(x, np.int32) for x in encoded["features"].to_pylist()]
    return fit(features, encoded["grade"].to_numpy().astype(np.int64))


def grade_documents(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add ``expected_grade`` (0 to 2) and ``good`` (chance of the best grade) to every row.

    Without words (null, empty or blank text) a document gets the base rates.
    """
    columns = [c for c in documents.columns if c not in ("expected_grade", "good")]
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [_features(words, i) for words in batch_words(batch.column(place), NOT_LETTERS)
                        for i in range(len(words))]
            tails = shared.value.tails(features)
            yield pa.record_batch([*batch.columns, pa.array(tails.sum(1)), pa.array(tails[:, -1])],
                                  [*columns, "expected_grade", "good"])

    kept = documents.select(columns)
    added = [StructField("expected_grade", DoubleType()), StructField("good", DoubleType())]
    return kept.mapInArrow(score, StructType(kept.schema.fields + added))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document of a corpus folder; ``accepted`` says that it is more likely good than not."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train(documents, graded(spark.read.parquet(f"{folder}/labels.parquet")))
    return (grade_documents(documents, model)
            .select("doc_id", "expected_grade", "good", (F.col("good") >= 0.5).alias("accepted")))


def accepted_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are more likely good than not."""
    model = train(documents, graded(spark.read.parquet(f"{folder}/labels.parquet")))
    # The documents may have columns that are named like the grades.
    own = {c: f"_own_{c}" for c in ("good", "expected_grade") if c in documents.columns}
    graded_rows = grade_documents(documents.withColumnsRenamed(own), model).where("good >= 0.5")
    return graded_rows.select(*[F.col(f"`{own.get(c, c)}`").alias(c) for c in documents.columns])
