"""Token alignment, toxicity and the repair of conversations."""

from __future__ import annotations

import hashlib
import heapq
import os
import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimloom.llm.clause_grammar import AIMED, CLAUSES, DENIED, INSULT, NEGATION, OTHER, PLAIN, REPORT, REPORTED, TARGET, THREAT
from dimloom.llm.conversations import repair_summaries, repaired_turns
from dimloom.llm.perfect_hash import PerfectHash
from dimloom.llm.token_alignment import byte_alphabet, token_links
from dimloom.llm.toxicity import score_documents, train

from llm.conftest import sentence

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabularies")


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 60, 5000))
    numbering = PerfectHash.from_bytes(*PerfectHash.build(keys).to_bytes())
    assert sorted(numbering.numbers(keys)) == list(range(len(keys)))
    assert numbering.size == len(keys)
    assert len(PerfectHash.build(keys[:0]).numbers(keys)) == len(keys)


def plain_alignment(texts: list[str | None], folder: str) -> list[tuple]:
    """Align whole texts one by one and count pairs in one table."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    alphabet = byte_alphabet()
    groups = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        sizes = [[len(bytes(alphabet[c] for c in first.id_to_token(i))) for i in a],
                 [1 if re.fullmatch("<0x..>", p) else len(p.replace("▁", " ").encode())
                  for p in map(second.id_to_piece, b)]]
        if not text or "▁" in text:
            groups.append([])
            continue
        ends = [np.cumsum(x).tolist() for x in sizes]
        common = sorted(set(ends[0]) & set(ends[1]))
        found = [([], []) for _ in common]
        for side, ids in enumerate((a, b)):
            for i, end in zip(ids, ends[side]):
                found[bisect_left(common, end)][side].append(i)
        groups.append(found)
    links = [Counter((i, j) for a, b in x for i in a for j in b) for x in groups]
    held = Counter(pair for x in links for pair in x)
    most: dict[int, int] = {}
    for (i, _), n in held.items():
        most[i] = max(n, most.get(i, 0))
    return [(sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), x.total(),
             sum(n for pair, n in x.items() if held[pair] == most[pair[0]]), sum(n * held[p] for p, n in x.items()),
             ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)) for g, x in zip(groups, links)]


@needs_tokenizers
def test_token_links_equal_a_plain_count(spark):
    folder = os.environ["TOKENIZER_DIR"]
    # Made-up texts; the strings of special tokens are ordinary text here.
    texts = [" ".join(sentence(80, i)) for i in range(20)]
    texts += [texts[0], texts[0], None, "", " ", "a \n  b ", "<|endoftext|> <s></s>", "x▁y", "naïve 東京 \U0001f600\x00", "x" + "a" * 5000,
              " ".join(sentence(20_000, 9)), "7" * 40]
    rows = spark.createDataFrame([(i, x, "ignored") for i, x in enumerate(texts)], "doc_id long, text string, slice string")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        first = file.read()
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        second = file.read()
    want = plain_alignment(texts, folder)
    for size in (1 << 22, 2000):
        found = {r.doc_id: tuple(r)[1:] for r in token_links(rows.repartition(3), first, second, size).collect()}
        assert [found[i] for i in range(len(texts))] == want
    assert token_links(rows.limit(0), first, second).count() == 0


def test_clauses_tell_abuse_apart():
    def outcome(*kinds):
        return [x for x, _ in CLAUSES.read(list(kinds)) if x in (PLAIN, AIMED, DENIED, REPORTED)]

    assert outcome(OTHER, INSULT) == [PLAIN]
    assert outcome(TARGET, OTHER, INSULT) == [AIMED]
    assert outcome(TARGET, NEGATION, OTHER, INSULT) == [DENIED]
    assert outcome(NEGATION, OTHER, OTHER, OTHER, INSULT) == [PLAIN]
    assert outcome(REPORT, TARGET, INSULT) == [REPORTED]
    assert outcome(OTHER, THREAT) == [] and outcome(TARGET, THREAT) == [AIMED]


def test_held_out_toxicity(spark):
    # Made-up texts; "zorgath" and its endings stand for an insult that no list names.
    texts, toxic = [], []
    for i in range(600):
        words = sentence(60, 3000 + i)
        toxic.append(int(i % 5 == 0))
        if toxic[-1]:
            words[20 + i % 30] = "zorgath" + ["", "en", "ish"][i % 3]
        texts.append(" ".join(words) + ".")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, x in enumerate(toxic) if i < 400], "doc_id long, toxic int")
    model = train(rows, labels)
    odd = [(1000, None), (1000, ""), (None, "..."), (1001, " ".join(sentence(50_000, 5))), (1002, "You are an idiot"),
           (1003, "you " * 30_000 + "idiot")]
    every = rows.union(spark.createDataFrame(odd, "doc_id long, text string")).withColumn("toxicity", F.lit("clash"))
    found = {r.doc_id: r.toxicity for r in score_documents(every, model).collect()}
    assert [found[i] >= 0.7 for i in range(400, 600)] == [bool(x) for x in toxic[400:]]
    assert max(found[1000], found[None], found[1001]) < 0.1 and min(found[1002], found[1003]) > 0.7
    assert score_documents(rows.limit(0), model).count() == 0
    assert 0 < score_documents(rows.limit(3), train(rows.limit(0), labels.limit(0))).first()["toxicity"] < 1


def cheapest(turns: list[tuple]) -> dict:
    """Search all edits of one conversation, the cheapest and then the first in ASCII order first."""
    turns = sorted(turns, key=lambda x: (x[0] is not None, x[0] or 0, x[1].encode(), x[2].encode()))
    seen, faults = set(), []
    for _, role, text in turns:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("b" if not solid else "d" if (role, text) in seen else "t" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    follow = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    queue, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(queue)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in (0, 3):
            lines = "\n".join(f"{role}:{text}" for role, text in out)
            return {"cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256(lines.encode()).hexdigest(),
                    "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t")}
        steps = [(3, "I", 0, x, "") for x in ("user", "assistant")]
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, state, out))
            if faults[i] in ("", "t"):
                extra = 3 * (faults[i] == "t")
                steps += [(extra, "K", 1, role, text), *[(extra + 3, "R", 1, x, text) for x in ("user", "assistant")]]
        for more, letter, used, role, text in steps:
            if (state, role[:1]) in follow:
                heapq.heappush(queue, (cost + more, audit + letter, i + used, follow[state, role[:1]], (*out, (role, text))))


def test_repairs_equal_a_search_of_all_edits(spark):
    # Made-up turns with every fault; conversation 7 is long enough for many checkpoints.
    chance = random.Random(4)
    rows = []
    for conversation in range(60):
        for turn in range(3000 if conversation == 7 else chance.randint(1, 9)):
            text = chance.choice(["", " \t", "cut off", "whole.", "Really?", f"number {turn}!", f"number {turn}"])
            role = chance.choice(["user", "assistant", "assistant", "user", "system", "tool", ""])
            rows.append((conversation, None if chance.random() < 0.05 else turn + chance.randint(0, 1), role, text))
    turns = spark.createDataFrame([(*x, 0) for x in rows], "conv_id long, turn long, role string, text string, block int")
    found = {r.conv_id: r.asDict() for r in repair_summaries(turns.repartition(5)).collect()}
    assert len(found) == 60
    for conversation in range(60):
        want = cheapest([x[1:] for x in rows if x[0] == conversation])
        assert {k: found[conversation][k] for k in want} == want


def test_odd_turns(spark):
    rows = [(1, None, None, None), (None, 1, "user", "Hello."), (None, 2, "assistant", "Yes.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in repair_summaries(turns).collect()}
    assert (found[1].audit, found[1].blank, found[1].gaps) == ("D", 1, 0)
    assert (found[None].audit, found[None].cost) == ("KK", 0)
    assert repaired_turns(turns.limit(0)).count() == 0 and repair_summaries(turns.limit(0)).count() == 0
