"""The corpus jobs: each takes the session and the folder of tables and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylake.llm import (
    bpe,
    collocations,
    decontamination,
    lm_scoring,
    packing,
    periodic_runs,
    quality_classifier,
    quality_rules,
    simhash,
    token_ids,
    toxicity,
    url_filters,
    warc,
)
from querylake.llm.tables import read_table
from querylake.llm.tokenizing import tokenizer_file

#: Hosts and paths that are always judged the same, before any pattern.
SITE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

#: The fifth of all documents from which no model learns.
HELD_OUT = "(crc32(CAST(doc_id AS STRING)) % 5 = 0)"

#: Documents with a lower quality score are rejected.
QUALITY_THRESHOLD = 0.3


def rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current quality policy for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    base = F.col("failures").bitwiseAND(F.lit(quality_rules.policy_mask("v1"))) != 0
    return (
        quality_rules.ledger(docs)
        .withColumn("base_failed", base)
        .withColumn("kept", ~F.col("base_failed") & quality_rules.passes("v2"))
        .drop("text")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by site rules first and spam patterns otherwise."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    sites = [(f"||{rule}", verdict, 1) for rule, verdict in SITE_RULES]
    spam = [(pattern, "block", 0) for pattern in url_filters.SPAM_PATTERNS]
    judged = url_filters.judge(pages, url_filters.rule_table(spark, sites + spam))
    rule = F.when(F.col("rank") == 1, F.substring("pattern", 3, 1_000_000))
    return judged.select("page_id", "host", "path", rule.alias("rule"), "verdict", "pattern")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens, with a checksum of its ids."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.pack(docs, tokenizer_file("byte_bpe_50k.json", tokenizers), end_id=0)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_id_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's token ids to Simple-8b files and report what the files hold."""
    docs = read_table(spark, folder, "documents")
    return token_ids.read_ids(token_ids.write_ids(docs, tokenizer_file("word_bpe_49k.json", tokenizers), end_id=1))


def encoded_texts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Checksums of every document's token ids, and of the text decoded from them."""
    docs = bpe.encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most, of those that occur 30 times or more."""
    return collocations.collocations(read_table(spark, folder, "documents"), least=30, top=2000, covered=80)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """How often each document repeats a passage four times or more in a row, and the run with the most repetitions.

    ``runs_sha256`` and ``collapsed_sha256`` are checksums of the list of runs and of the text without the repetitions.
    """
    def more_often(a, b):
        difference = a["length"] * b["period"] - b["length"] * a["period"]
        return F.when(difference > 0, -1).when(difference < 0, 1).otherwise(F.signum(F.when(a["start"] == b["start"], a["period"] - b["period"]).otherwise(a["start"] - b["start"]))).cast("int")

    found = periodic_runs.periodic_runs(docs, times=4, least=6).withColumn("best", F.get(F.array_sort("runs", more_often), F.lit(0)))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), distance=4, width=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as WARC and report what the archive holds of it."""
    return warc.read_archive(warc.write_archive(read_table(spark, folder, "pages")), payloads=False)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model that has not seen the held-out fifth."""
    scores = toxicity.toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), f"NOT {HELD_OUT}")
    return _judged(scores, 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, by a model that has not seen the held-out fifth."""
    scores = quality_classifier.quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), f"NOT {HELD_OUT}")
    return _judged(scores, QUALITY_THRESHOLD)


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    held_out = F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the matched share of the item and the places."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def target_likeness(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How much more each document reads like well-written ones than like the corpus as a whole.

    The target is the documents labelled as good, without the held-out fifth.
    """
    good = read_table(spark, folder, "labels").where(f"quality = 1 AND NOT {HELD_OUT}")
    return lm_scoring.score(read_table(spark, folder, "documents"), good, tokenizer_file("byte_bpe_50k.json", tokenizers))
