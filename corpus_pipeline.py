"""From raw documents to packed training sequences.

Each stage reads the documents that its predecessor kept; ``run`` writes every stage's result to shared
storage, so a later failure does not repeat the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querylake.llm import pipeline_stages as stages
from querylake.llm.tables import read_table, stored

STAGES = [
    ("quality_rules", stages.pass_quality_rules),
    ("quality_classifier", stages.pass_quality_classifier),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("decontamination", stages.drop_benchmark_passages),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
