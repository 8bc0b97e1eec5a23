"""The stages of the corpus pipeline.

Each takes the session, the documents so far and the folder of tables.  All but the last return
documents with the columns they came with.  The rules, the classifier and decontamination judge every row by its own
text.  Near-duplicates are told apart by ``doc_id``: rows without one are kept, and of rows that share one, one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylake.llm import decontamination, packing, quality_classifier, quality_rules, simhash
from querylake.llm.queries import HELD_OUT, QUALITY_THRESHOLD
from querylake.llm.tables import read_table
from querylake.llm.tokenizing import tokenizer_file


def pass_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the current quality policy passes."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    entries = quality_rules.ledger(docs.select(row, F.col("text").alias("text")))
    return entries.where(quality_rules.passes("v2")).select("row.*")


def pass_quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose quality score reaches the threshold.

    The model learns from the whole ``documents`` table, since few bad examples pass the rules.
    """
    labels, examples = read_table(spark, folder, "labels"), read_table(spark, folder, "documents")
    return quality_classifier.of_quality(docs, QUALITY_THRESHOLD, labels, f"NOT {HELD_OUT}", examples)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once if its row repeats."""
    groups = simhash.near_duplicates(docs, distance=4, width=4)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    rest = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    return rest.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(rest.where("doc_id IS NULL"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.uncontaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)
