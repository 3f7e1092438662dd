"""Language of a text by bit-sliced Bloom filters of character n-grams.

One table of slots serves all languages: slot ``i`` holds a bit for each
language. An n-gram sets its language's bit in several slots, and the
conjunction of these slots gives all languages that have the n-gram at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm.words import NOT_LETTERS, mix, text_slices

#: Bytes of an n-gram, slots of the filter and slots that each n-gram sets.
GRAM, SLOTS, PROBES = 4, 1 << 21, 3
#: An n-gram belongs to a language from this share of its n-grams (so at most 50,000 do) ...
LEAST_SHARE = 2e-5
#: ... and from this part of its share in the language where it is most common.
LEAST_PART = 0.25

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[NOT_LETTERS] = 32


def _grams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, rows, row of each n-gram, n-gram); other signs than letters count as one space each."""
    for first, data, offsets in text_slices(column):
        count = max(0, len(data) - GRAM + 1)
        folded = _FOLD[data].astype(np.uint32)
        grams = np.zeros(count, np.uint32)
        for i in range(GRAM):
            grams |= folded[i:i + count] << np.uint32(8 * i)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        whole = rows[:count] == rows[GRAM - 1:] if count else np.zeros(0, bool)
        yield first, len(offsets) - 1, rows[:count][whole], grams[whole]


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    """The slots of each n-gram."""
    spread = mix(grams.astype(np.uint64) + np.uint64(1))
    return [((spread >> np.uint64(21 * i)) & np.uint64(SLOTS - 1)).astype(np.int32) for i in range(PROBES)]


@dataclass
class LanguageFilter:
    """Bits of all languages by slot; eight languages take one column."""

    languages: list[str]
    bits: np.ndarray

    def false_rates(self) -> np.ndarray:
        """How often each language seems to have an n-gram that it has not."""
        full = np.array([(self.bits[:, i // 8] >> np.uint8(i % 8) & 1).mean() for i in range(len(self.languages))])
        return np.minimum(full ** PROBES, 0.99)

    def hits(self, rows: np.ndarray, grams: np.ndarray, count: int) -> np.ndarray:
        """Number of n-grams of each row that each language has."""
        slots = _slots(grams)
        found = np.zeros((count, len(self.languages)), np.int64)
        for column in range(self.bits.shape[1]):
            mask = self.bits[slots[0], column]
            for slot in slots[1:]:
                mask = mask & self.bits[slot, column]
            table = np.bincount(rows * 256 + mask, minlength=count * 256).reshape(count, 256)
            own = range(8 * column, min(8 * column + 8, len(self.languages)))
            found[:, list(own)] = table @ np.array([[v >> (i % 8) & 1 for i in own] for v in range(256)])
        return found


def build_filter(languages: list[str], members: dict[str, np.ndarray]) -> LanguageFilter:
    """Insert the n-grams of each language."""
    bits = np.zeros((SLOTS, max(1, -(-len(languages) // 8))), np.uint8)
    for i, language in enumerate(languages):
        for slot in _slots(members.get(language, np.empty(0, np.uint32))):
            bits[slot, i // 8] |= np.uint8(1 << i % 8)
    return LanguageFilter(languages, bits)


def learn(documents: DataFrame) -> LanguageFilter:
    """Learn a filter from ``text`` and ``lang``; rows without a language are left out."""
    known = documents.where("lang IS NOT NULL").select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(1).dictionary_encode()
            codes = names.indices.to_numpy().astype(np.uint64)
            for first, size, rows, grams in _grams(batch.column(0)):
                keys, n = np.unique(codes[first:first + size][rows] << np.uint64(32) | grams, return_counts=True)
                yield pa.record_batch([names.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64))),
                                       pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)],
                                      ["lang", "gram", "n"])

    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_gram = counts.groupBy("gram").agg(F.collect_list(F.struct("lang", "n")).alias("langs"))
    totals = {row["lang"]: row["n"] for row in
              known.groupBy("lang").agg(F.sum(F.octet_length(F.coalesce("text", F.lit("")))).alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return build_filter([], {})
    size = F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(float(totals[k] or 1)))])
    shares = F.transform("langs", lambda x: F.struct(x["lang"].alias("lang"), (x["n"] / size[x["lang"]]).alias("share")))
    kept = (by_gram.select("gram", shares.alias("langs")).withColumn("most", F.array_max(F.transform("langs", lambda x: x["share"])))
            .where(F.col("most") >= LEAST_SHARE).select("gram", "most", F.inline("langs"))
            .where((F.col("share") >= LEAST_SHARE) & (F.col("share") >= F.col("most") * LEAST_PART))
            .select("lang", "gram").toArrow())
    names, grams = np.array(kept["lang"].to_pylist(), object), kept["gram"].to_numpy().astype(np.uint32)
    return build_filter(languages, {x: grams[names == x] for x in languages})


def predict(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from ``text`` alone.

    The score is the chosen language's part of all hits, after the expected
    false hits are taken off. Ties go to the first name. A null text and one
    without letters get ``und`` and 0, as does every text without a learned
    language.
    """
    columns = [c for c in documents.columns if c not in ("lang_pred", "score")]
    shared, rates = documents.sparkSession.sparkContext.broadcast(model), model.false_rates()

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages or ["und"], object)
        for batch in batches:
            best, scores = [], []
            for _, size, rows, grams in _grams(batch.column(1)):
                hits = shared.value.hits(rows, grams, size)
                total = np.bincount(rows, minlength=size)[:, None]
                true = np.maximum(hits - total * rates, 0) / (1 - rates) if len(rates) else np.zeros((size, 1))
                top = true.argmax(1)
                best.append(names[top])
                scores.append(true[np.arange(size), top] / np.maximum(true.sum(1), 1e-9))
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(best) if best else [], pa.string()),
                                   pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                  ["_row", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = documents.select(F.struct(*columns, letters.alias("_letters")).alias("_row"), "text")
    schema = f"_row {rows.schema['_row'].dataType.simpleString()}, lang_pred string, score double"
    found = rows.mapInArrow(decide, schema)
    return found.select(*[F.col(f"_row.`{c}`").alias(c) for c in columns],
                        F.when(F.col("_row._letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                        F.when(F.col("_row._letters"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents; a third, by a hash of the id, is held out from learning."""
    documents = (spark.read.parquet(f"{folder}/documents.parquet")
                 .withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1))
    model = learn(documents.where(~F.col("held_out")))
    return predict(documents.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")
