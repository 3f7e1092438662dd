"""Near-duplicate documents by the Jaccard similarity of their five-word runs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm import similar_sets
from dimloom.llm.components import components
from dimloom.llm.tables import stored


def _links(block: similar_sets.Block) -> pa.RecordBatch:
    """A tree of the links between the documents of a block."""
    return similar_sets.spanning_links(np.array(block.ids), block.similar())


def similar_documents(documents: DataFrame) -> DataFrame:
    """Group documents that links of similarity 0.8 or more connect.

    Returns one row per row of ``documents``: ``doc_id``, ``n_shingles``
    (distinct runs of five words; fewer words count as one run) and
    ``component_id``, the smallest ``doc_id`` that the document reaches. Null,
    empty and blank texts have no runs and reach only themselves. A row
    without ``doc_id`` has no component. Other columns are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    named = texts.where("id IS NOT NULL")
    levels = similar_sets.frequency_levels(named, False)
    sets = stored(similar_sets.text_sets(named, False, levels))
    firsts = stored(similar_sets.first_places(sets))
    links = similar_sets.compare_groups(named, False, levels, firsts, similar_sets.candidate_groups(sets),
                                        _links, "a long, b long")
    roots = (firsts.join(components(links).withColumnRenamed("node", "id"), "id", "left")
             .select("set_id", F.coalesce("root", "id").alias("component")))
    unnamed = texts.where("id IS NULL")
    if not unnamed.isEmpty():
        sets = sets.union(similar_sets.text_sets(unnamed, False, levels))
    return sets.select("id", "set_id", "size").join(roots, "set_id", "left").select(
        F.col("id").alias("doc_id"), F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a corpus folder."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def _one_row_of_each_id(documents: DataFrame) -> DataFrame:
    """Of the rows that repeat an id, only the one with the greatest text; rows without an id all stay."""
    repeated = stored(documents.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return documents
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    chosen = (documents.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
              .agg(F.max(F.struct("text", *others)).alias("row")).select("doc_id", "row.*"))
    return documents.join(repeated, "doc_id", "left_anti").unionByName(stored(chosen)).select(documents.columns)


def one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one row of each id.

    Rows without ``doc_id`` belong to no group and all stay.
    """
    documents = _one_row_of_each_id(documents)
    named = documents.where("doc_id IS NOT NULL")
    kept = similar_documents(named).where("doc_id = component_id").select("doc_id")
    return (named.join(kept, "doc_id", "left_semi").select(documents.columns)
            .union(documents.where("doc_id IS NULL")))
