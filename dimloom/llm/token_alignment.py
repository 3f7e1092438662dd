"""Alignment of two tokenizers: which of their tokens cover the same text, and how common each pair is.

Byte offsets where both tokenizers end a token cut a text's tokens into
groups; all pairs of a group's tokens are linked. How many documents hold a
pair linked is counted over the whole corpus:

1. Texts are encoded once and stored as token ids, in slices of bounded size.
   Each slice gives its distinct pairs and how many of its documents hold them.
2. Pairs are dealt into shards by their first token. A minimal perfect hash
   numbers the distinct pairs of a shard.
3. The slices' numbers are added into dense vectors, indexed by the hash, and
   the vectors are summed as a tree.
4. Each slice gets the counts of its own pairs, aligns its documents again and
   looks the counts up. A stored key under each number proves the hit.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm.perfect_hash import PerfectHash
from dimloom.llm.tables import stored
from dimloom.llm.words import mix

#: Bytes of text in a slice; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
#: Slices whose counts one task adds into a vector, and vectors that one task adds up.
FAN_IN = 256
#: Bits of a token id within a pair.
ID_BITS = 21
#: Groups with more links than this are counted by distinct tokens first.
_LARGE = 64

#: How the first vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [i for i in range(256) if i not in printable]
    return {**{chr(i): i for i in printable}, **{chr(256 + n): i for n, i in enumerate(others)}}


class Tokens:
    """Token ids of consecutive texts, and the index after each text's last token."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray):
        self.ids, self.bounds = ids, bounds

    @classmethod
    def of(cls, rows: list) -> Tokens:
        bounds = np.cumsum([len(x) for x in rows], dtype=np.int64)
        return cls(np.concatenate([np.empty(0, np.int64), *[np.asarray(x, np.int64) for x in rows]]), bounds)

    def only(self, texts: np.ndarray) -> Tokens:
        """The same texts, of which those not chosen lose their tokens."""
        sizes = np.diff(self.bounds, prepend=0)
        return self if texts.all() else Tokens(self.ids[np.repeat(texts, sizes)], np.cumsum(sizes * texts))

    def rows(self, kind: np.dtype) -> pa.Array:
        """The ids of each text as compressed bytes."""
        pack = zstandard.ZstdCompressor(level=1).compress
        ids, lows = self.ids.astype(kind), [0, *self.bounds[:-1].tolist()]
        return pa.array([pack(ids[low:high].tobytes()) for low, high in zip(lows, self.bounds.tolist())], pa.binary())

    @classmethod
    def read(cls, rows: list[bytes], kind: np.dtype) -> Tokens:
        """The tokens that ``rows`` has packed."""
        unpack = zstandard.ZstdDecompressor().decompress
        return cls.of([np.frombuffer(unpack(x), kind) for x in rows])

    def owners(self) -> np.ndarray:
        """The text of each token."""
        return np.repeat(np.arange(len(self.bounds)), np.diff(self.bounds, prepend=0))


class Encoders:
    """Both tokenizers, and the bytes that each of their ids stands for."""

    def __init__(self, first: str, second: bytes):
        import sentencepiece
        import tiktoken

        alphabet = byte_alphabet()
        content = json.loads(first)
        special = {x["id"] for x in content["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in entry): i
                 for entry, i in content["model"]["vocab"].items() if i not in special}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = pa.array([bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p)
                                      else p.replace("\u2581", " ").encode() for p in pieces], pa.large_binary())
        self.sizes = [np.zeros(max(ranks.values()) + 1, np.int64), pc.binary_length(self.second_bytes).to_numpy()]
        for data, i in ranks.items():
            self.sizes[0][i] = len(data)
        #: The narrowest type for the ids of each tokenizer.
        self.types = [np.min_scalar_type(len(x)) for x in self.sizes]

        width = max(map(len, self.sizes))
        #: Each id as text with what follows it: a comma, or at the end of a group the mark after its side.
        self.labels = [f"{i}{mark}" for mark in ",|;" for i in range(width)]

    def encode(self, texts: list[str | None]) -> list[Tokens]:
        """Tokens of each text by both tokenizers; none where they don't give the text back."""
        spaced = [" " + text if text else "" for text in texts]
        first = [self.first.encode_to_numpy(x, disallowed_special=()) for x in spaced]
        # The second tokenizer puts a space before a text by itself.
        second = Tokens.of(self.second.encode([x or "" for x in texts], num_threads=1))
        given = self.second_bytes.take(pa.array(second.ids))
        data = memoryview(given.buffers()[2] or b"").cast("B")
        ends = np.cumsum(self.sizes[1][second.ids])[second.bounds - 1] * (second.bounds > 0) if len(second.ids) else second.bounds
        low, whole = 0, []
        for text, high in zip(spaced, ends.tolist()):
            whole.append(data[low:high] == text.encode())
            low = high
        return [Tokens.of([x if ok else () for x, ok in zip(first, whole)]), second.only(np.array(whole, bool))]


@lru_cache(maxsize=1)
def _encoders(first: str, second: bytes) -> Encoders:
    """One pair of tokenizers for all tasks of a worker process."""
    return Encoders(first, second)


class Alignment:
    """Groups and links of consecutive texts."""

    def __init__(self, sides: list[Tokens], encoders: Encoders):
        self.sides, self.labels = sides, encoders.labels
        ends = [np.cumsum(size[side.ids]) for side, size in zip(sides, encoders.sizes)]
        #: Whether each token is the last of its group, and the group's number.
        self.last, self.group = [], []
        for own, other in (ends, ends[::-1]):
            marks = np.zeros(own[-1] + 1 if len(own) else 0, bool)
            marks[other] = True
            self.last.append(marks[own])
            self.group.append(np.cumsum(self.last[-1]) - self.last[-1])

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair and number of every link; a large group's equal links come as one."""
        sides = [(group, side.ids, np.ones(len(group), np.int64)) for group, side in zip(self.group, self.sides)]
        owner = np.zeros(int(self.last[0].sum()), np.int64)
        owner[self.group[0]] = self.sides[0].owners()
        many = np.prod([np.bincount(group, minlength=len(owner)) for group in self.group], axis=0) > _LARGE
        parts = []
        if many.any():
            large = []
            for group, ids, _ in sides:
                keys, counts = np.unique(group[many[group]] << ID_BITS | ids[many[group]], return_counts=True)
                large.append([keys >> ID_BITS, keys & ((1 << ID_BITS) - 1), counts])
            parts.append(_paired(*large, len(owner)))
            sides = [[x[~many[side[0]]] for x in side] for side in sides]
        parts.append(_paired(*sides, len(owner)))
        groups, pairs, counts = (np.concatenate(x) for x in zip(*parts))
        return owner[groups], pairs, counts

    def texts(self) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2``."""
        before = [np.concatenate([[0], np.cumsum(np.bincount(x, minlength=int(self.last[0].sum())))]) for x in self.group]
        place = [np.arange(len(self.group[0])) + before[1][self.group[0]],
                 np.arange(len(self.group[1])) + before[0][self.group[1] + 1]]
        width = len(self.labels) // 3
        labels = np.empty(sum(map(len, place)), np.int64)
        for side, (at, last) in enumerate(zip(place, self.last)):
            labels[at] = self.sides[side].ids + (side * width + width) * last
        found, low = [], 0
        for high in (self.sides[0].bounds + self.sides[1].bounds).tolist():
            found.append("".join(map(self.labels.__getitem__, labels[low:high].tolist()))[:-1])
            low = high
        return found


def _paired(first: list[np.ndarray], second: list[np.ndarray], groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, pair and number of links between tokens of equal groups, which ascend on both sides."""
    held = np.bincount(second[0], minlength=groups)
    sizes = held[first[0]]
    left = np.repeat(np.arange(len(sizes)), sizes)
    skipped = (np.cumsum(held) - held)[first[0]] - (np.cumsum(sizes) - sizes)
    right = np.arange(len(left)) + skipped[left]
    return first[0][left], first[1][left] << ID_BITS | second[1][right], first[2][left] * second[2][right]


#: What is stored of each slice: a row for each document, then a row for each shard of its pairs.
ENCODED = ("slice long, doc_id long, first binary, second binary, "
           "shard long, keys array<long>, documents array<long>")
_COLUMNS = pa.schema([("slice", pa.int64()), ("doc_id", pa.int64()), ("first", pa.binary()), ("second", pa.binary()),
                      ("shard", pa.int64()), ("keys", pa.list_(pa.int64())), ("documents", pa.list_(pa.int64()))])
#: Parts of the pairs. A part holds at most the vocabularies' product divided by this.
SHARDS = 64


def _rows(number: int, **columns: pa.Array) -> pa.RecordBatch:
    """Rows of one slice with some columns of the stored table; the others are null."""
    size = len(next(iter(columns.values())))
    columns["slice"] = pa.array(np.full(size, number))
    return pa.record_batch([columns.get(x.name, pa.nulls(size, x.type)) for x in _COLUMNS], schema=_COLUMNS)


def _by_shard(keys: np.ndarray, documents: np.ndarray) -> dict[str, pa.Array]:
    """Deal pairs into shards by a hash of their first token."""
    shard = (mix((keys >> ID_BITS).astype(np.uint64)) % np.uint64(SHARDS)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    present, starts = np.unique(shard[order], return_index=True)
    parts = np.split(order, starts[1:]) if len(present) else []
    return {"shard": pa.array(present), "keys": pa.array([keys[x] for x in parts], pa.list_(pa.int64())),
            "documents": pa.array([documents[x] for x in parts], pa.list_(pa.int64()))}


def _numbers(column: pa.ChunkedArray, row: int) -> np.ndarray:
    return column[row].values.to_numpy(zero_copy_only=False)


def _list(values: np.ndarray) -> pa.Array:
    return pa.array([values], pa.list_(pa.from_numpy_dtype(values.dtype)))


def _hash_rows(table: pa.Table) -> tuple[PerfectHash, np.ndarray]:
    """The hash of a shard and the key stored under each number."""
    return (PerfectHash.from_bytes(table["flags"][0].as_py(), table["slots"][0].as_py()), _numbers(table["keys"], 0))


def _number_pairs(table: pa.Table) -> pa.Table:
    keys = table["key"].to_numpy()
    numbering = PerfectHash.build(keys)
    ordered = np.empty_like(keys)
    ordered[numbering.numbers(keys)] = keys
    flags, slots = numbering.to_bytes()
    return pa.table({"shard": table["shard"][:1], "flags": [flags], "slots": pa.array([slots], pa.list_(pa.int64())),
                     "keys": _list(ordered)})


def _count_vector(pairs: pa.Table, index: pa.Table) -> pa.Table:
    numbering, keys = _hash_rows(index)
    total = np.zeros(len(keys), np.int64)
    for row in range(len(pairs)):
        total[numbering.numbers(_numbers(pairs["keys"], row))] += _numbers(pairs["documents"], row)
    return pa.table({"shard": index["shard"][:1], "branch": index["branch"][:1], "counts": _list(total)})


def _sum_vectors(table: pa.Table) -> pa.Table:
    total = _numbers(table["counts"], 0).copy()
    for row in range(1, len(table)):
        total += _numbers(table["counts"], row)
    return pa.table({"shard": table["shard"][:1], "branch": table["branch"][:1], "counts": _list(total)})


def _look_up(pairs: pa.Table, index: pa.Table) -> pa.Table:
    """Counts of each slice's pairs, negative where no pair of the same first token has more."""
    numbering, keys = _hash_rows(index)
    counts = _numbers(index["counts"], 0)
    tokens, owner = np.unique(keys >> ID_BITS, return_inverse=True)
    most = np.zeros(len(tokens), np.int64)
    np.maximum.at(most, owner, counts)
    signed = np.where(counts == most[owner], -counts, counts)
    found = []
    for row in range(len(pairs)):
        asked = _numbers(pairs["keys"], row)
        numbers = numbering.numbers(asked)
        if not np.array_equal(keys[numbers], asked):
            raise ValueError("a pair of the documents is missing from the counts")
        found.append(signed[numbers])
    return pa.table({"slice": pairs["slice"], "keys": pairs["keys"],
                     "counts": pa.array(found, pa.list_(pa.int64()))})


def _slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about ``size`` bytes of text, or one row."""
    part = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)) // size
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    for low, high in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(low, high - low)


def token_links(documents: DataFrame, first: str, second: bytes, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Align the tokens of every whole text and weigh its links by how common they are in the corpus.

    ``first`` is the JSON text of a byte-level tokenizer, ``second`` a
    sentencepiece model with byte fallback. Returns for each row, repeated
    rows included, its ``doc_id`` and

    * ``n_a``, ``n_b``, ``n_groups``: tokens of each tokenizer and groups,
    * ``n_links``: linked pairs of token occurrences,
    * ``n_best``: links whose pair no other pair of its first token exceeds,
    * ``count_sum``: the sum, over links, of the documents that hold the pair,
    * ``groups``: token ids as ``a1,a2|b1;a3|b2``.

    A null or empty text, and one that a tokenizer can't give back, has zeros
    and no groups. Other columns are ignored.
    """
    vocabularies = documents.sparkSession.sparkContext.broadcast((first, second))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(*vocabularies.value)
        number = TaskContext.get().partitionId() << 32
        for part in chain.from_iterable(_slices(batch, slice_bytes) for batch in batches):
            sides = encoders.encode(part["text"].to_pylist())
            texts, pairs, _ = Alignment(sides, encoders).links()
            # A text's number fits above a pair, so one sort finds the distinct pairs of all texts.
            held = np.unique(texts << 2 * ID_BITS | pairs) & ((1 << 2 * ID_BITS) - 1)
            keys, counts = np.unique(held, return_counts=True)
            yield _rows(number, doc_id=part["doc_id"], first=sides[0].rows(encoders.types[0]),
                        second=sides[1].rows(encoders.types[1]))
            yield _rows(number, **_by_shard(keys, counts))
            number += 1

    def measure(table: pa.Table, answers: pa.Table) -> pa.Table:
        encoders = _encoders(*vocabularies.value)
        sides = [Tokens.read(table[name].to_pylist(), kind) for name, kind in zip(("first", "second"), encoders.types)]
        alignment = Alignment(sides, encoders)
        texts, pairs, links = alignment.links()
        keys, counts = (np.concatenate([np.empty(0, np.int64), *[_numbers(answers[x], i) for i in range(len(answers))]])
                        for x in ("keys", "counts"))
        order = np.argsort(keys)
        found = counts[order][np.searchsorted(keys[order], pairs)]
        sums = [np.zeros(len(table), np.int64) for _ in range(4)]
        np.add.at(sums[0], sides[0].owners(), alignment.last[0])
        for total, values in zip(sums[1:], (links, links * (found < 0), links * np.abs(found))):
            np.add.at(total, texts, values)
        return pa.table({"doc_id": table["doc_id"], "n_a": np.diff(sides[0].bounds, prepend=0),
                         "n_b": np.diff(sides[1].bounds, prepend=0), "n_groups": sums[0], "n_links": sums[1],
                         "n_best": sums[2], "count_sum": sums[3], "groups": pa.array(alignment.texts(), pa.string())})

    encoded = stored(documents.select("doc_id", "text").mapInArrow(encode, ENCODED))
    tokens = encoded.where("first IS NOT NULL").select("slice", "doc_id", "first", "second")
    pairs = encoded.where("keys IS NOT NULL").select("slice", "shard", "keys", "documents")
    slices = pairs.agg(F.count_distinct("slice")).first()[0]
    branches = 1 + slices // FAN_IN
    pairs = pairs.withColumn("branch", F.pmod(F.xxhash64("slice"), F.lit(branches)))
    every_branch = F.expr(f"explode(sequence(0L, {branches - 1}L)) AS branch")

    distinct = pairs.select("shard", F.explode("keys").alias("key")).distinct()
    index = stored(distinct.groupBy("shard").applyInArrow(
        _number_pairs, "shard long, flags binary, slots array<long>, keys array<long>"))
    vectors = (pairs.groupBy("shard", "branch").cogroup(index.select("*", every_branch).groupBy("shard", "branch"))
               .applyInArrow(_count_vector, "shard long, branch long, counts array<long>"))
    while branches > 1:
        branches = -(-branches // FAN_IN)
        vectors = (vectors.withColumn("branch", F.expr(f"branch % {branches}")).groupBy("shard", "branch")
                   .applyInArrow(_sum_vectors, "shard long, branch long, counts array<long>"))
    counted = stored(index.join(vectors.drop("branch"), "shard")).select("*", every_branch)
    answers = (pairs.groupBy("shard", "branch").cogroup(counted.groupBy("shard", "branch"))
               .applyInArrow(_look_up, "slice long, keys array<long>, counts array<long>"))
    return (tokens.groupBy("slice").cogroup(answers.groupBy("slice"))
            .applyInArrow(measure, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                   "n_best long, count_sum long, groups string"))


def document_token_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align a byte-level and a sentencepiece vocabulary over all documents of a corpus folder.

    ``tokenizers`` is the folder of both vocabularies, by default the one that
    ``TOKENIZER_DIR`` names. Token groups are returned as their SHA-256.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as file:
        first = file.read()
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        second = file.read()
    links = token_links(spark.read.parquet(f"{folder}/documents.parquet"), first, second)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return links.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        digest.alias("groups_sha256"))
