"""Prepare a training corpus: filter, deduplicate, decontaminate and mix its documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimloom.llm.decontamination import uncontaminated
from dimloom.llm.document_groups import one_of_each_group
from dimloom.llm.line_dedup import drop_repeated_lines
from dimloom.llm.mixing import mix_documents
from dimloom.llm.quality import accepted_documents
from dimloom.llm.tables import stored

#: Each stage takes the session, the documents so far and the corpus folder.
STAGES = [
    ("quality", accepted_documents),
    ("line_dedup", drop_repeated_lines),
    ("document_dedup", one_of_each_group),
    ("decontamination", uncontaminated),
    ("mixture", mix_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder; each result is stored before the next stage."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        documents = stored(stage(spark, documents, folder))
    return documents
