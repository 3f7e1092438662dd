"""All stages of the corpus pipeline, one after the other."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

from llm.conftest import sentence


def test_the_corpus_comes_out_clean_and_whole(spark, tmp_path):
    # Made-up texts: good ones in lines, junk full of marks, copies, a shared line and a copied benchmark item.
    good = ["\n".join(" ".join(sentence(12, 50 * i + j)) for j in range(8)) for i in range(40)]
    junk = [" ".join(f"{x}$$$" for x in sentence(60, 9000 + i)) for i in range(40)]
    item = " ".join(sentence(40, 77))
    shared = " ".join(sentence(15, 78))
    texts = [*good, *junk, good[0], good[1] + "\n" + shared, " ".join(sentence(60, 79)) + "\n" + shared, f"{good[2]}\n{item}"]
    rows = [(i, text, "en", f"s{i % 2}", len(text), f"note {i}") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, good string"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 40), 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id: r.text for r in found}
    assert not set(kept) & set(range(40, 80)) and 83 not in kept
    assert all(r.good == f"note {r.doc_id}" and r.lang == "en" for r in found)
    # Whatever is drawn has its own text, less the lines that an earlier document has.
    for doc_id, text in kept.items():
        assert text and set(text.split("\n")) <= set(texts[doc_id].split("\n"))
    lines = Counter(line for text in kept.values() for line in text.split("\n"))
    assert max(lines.values()) == 1
    assert len(set(kept) & set(range(40))) > 30
