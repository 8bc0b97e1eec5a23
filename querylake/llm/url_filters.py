"""URL filters: pattern rules found through their rarest literal token.

Running every rule's regular expression on every address would cost rules times addresses.
Instead each rule is filed under the one of its literal tokens that fewest addresses contain.  An
address looks up its own tokens, and only the rules found there run their expression on it.

Pattern syntax, matched against host and path joined (``news.example.org/en/1``):

- ``||`` at the start: the pattern begins at the host or at one of its parent domains
- ``|`` at the end: the address ends here
- ``*``: any characters
- ``^``: a separator or the end

Only DataFrame operations are used.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules are (pattern, verdict, rank).  The highest rank that matches decides, then the longest pattern.
RULE_SCHEMA = "array<struct<pattern: string, verdict: string, rank: int>>"

#: Host names, or parts between dots, that mark gambling, pharmacy, adult and advertising sites.
SPAM_PATTERNS = [
    "||ads-",
    "||ads.",
    "||casino.",
    "||cheap-pills.",
    "||free-bets.",
    "||free-money.",
    "||payday-loans.",
    "||porn.",
    "||viagra.",
    "||xxx.",
]


def rule_table(spark: SparkSession, rules: list[tuple[str, str, int]]) -> DataFrame:
    """A DataFrame of (pattern, verdict, rank) rules."""
    text = json.dumps([dict(zip(("pattern", "verdict", "rank"), rule)) for rule in rules])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), RULE_SCHEMA)))


def host_of(url: Column) -> Column:
    """The host with any port: between the first ``://`` and the next of ``/?#``, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The path after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def compiled(rules: DataFrame) -> DataFrame:
    """Add each rule's regular expression and the tokens that any address it matches must contain.

    A token at an open end of the pattern or beside ``*`` may continue in the address, so it is
    not used.  A rule without a usable token gets the empty token, which every address has.
    """
    p = F.col("pattern")
    at_host, at_end = p.startswith("||"), p.endswith("|") & (p != "||")
    body = F.regexp_replace(p, r"^\|\||\|$", "")
    escaped = F.regexp_replace(body, r"([\\.+?()\[\]{}$|])", r"\\$1")
    expression = F.replace(F.replace(escaped, F.lit("*"), F.lit(".*")), F.lit("^"), F.lit(r"(?:[^a-zA-Z0-9_.%-]|$)"))
    bounded = F.concat(F.when(at_host, "/").otherwise("*"), F.lower(body), F.when(at_end, "/").otherwise("*"))
    tokens = F.regexp_extract_all(bounded, F.lit(r"(?<![a-z0-9*])([a-z0-9]+)(?![a-z0-9*])"), F.lit(1))
    return rules.where(p.isNotNull()).select(
        "pattern",
        "verdict",
        "rank",
        F.concat(F.lit("(?s)"), F.when(at_host, r"^(?:[^/]*\.)?").otherwise(""), expression, F.when(at_end, r"\z").otherwise("")).alias("expression"),
        F.when(F.size(tokens) > 0, F.array_distinct(tokens)).otherwise(F.array(F.lit(""))).alias("tokens"),
    )


def address_tokens(address: Column) -> Column:
    """The distinct letter-and-digit tokens of an address, and always the empty token."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower(address), "[^a-z0-9]+")))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``pattern``, ``rank`` and ``verdict`` to every row of ``pages``.

    Of the rules that match, the highest rank decides, then the longest pattern, then ``allow``
    over ``block``, then the last pattern in alphabetical order.  Without a match, ``pattern`` is null and the
    verdict is ``default``.  A null url, or one without ``://``, has an empty host and path.
    Repeated urls are judged once.  Columns of ``pages`` with the name of a result are replaced.
    """
    own = {"host", "path", "pattern", "rank", "verdict"}
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c.lower() not in own]).alias("row")
    rows = pages.select(row, host_of(F.col(f"`{url}`")).alias("host"), path_of(F.col(f"`{url}`")).alias("path"))
    addresses = rows.select(F.concat("host", "path").alias("address")).distinct()
    found = addresses.select("address", F.explode(address_tokens(F.col("address"))).alias("token"))

    terms = compiled(rules).withColumn("token", F.explode("tokens")).drop("tokens")
    used = found.join(terms.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("n"))
    index = (
        terms.join(used, "token", "left")
        .groupBy("pattern", "verdict", "rank", "expression")
        .agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token"))
    )
    order = F.struct("rank", F.length("pattern").alias("length"), (F.col("verdict") == "allow").alias("allow"))
    best = (
        found.join(index, "token")
        .where(F.expr("address rlike expression"))
        .groupBy("address")
        .agg(F.max(F.struct(order.alias("order"), "pattern", "verdict")).alias("best"))
    )
    return (
        rows.withColumn("address", F.concat("host", "path"))
        .join(best, "address", "left")
        .select("row.*", "host", "path", "best.pattern", F.col("best.order.rank").alias("rank"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
