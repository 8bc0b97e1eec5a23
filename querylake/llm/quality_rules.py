"""Quality rules kept as a bitmask ledger.

Every rule is evaluated once per document.  The ledger stores the measurements and one failure
bit per rule.  A policy is a versioned set of rules, so applying another policy, or asking what a
policy would keep without one of its rules, is bit arithmetic on the ledger and reads no text.

Only built-in SQL functions are used.  All work on a text happens within its row, so nothing is
shuffled, and a text of any length is measured whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Name and failure condition of each rule; its bit is its place in this list, so only append.
RULES = [
    ("few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    ("capitals", "2 * n_capitals > word_chars"),
]

#: The rules that each policy version applies.
POLICIES = {
    "v1": ["few_words", "repeated_phrases"],
    "v2": ["few_words", "repeated_phrases", "word_length", "symbols", "repeated_lines", "capitals"],
}

_SPACE = r"[\\x20\\x09-\\x0D]"


def _let(name: str, value: str, body: str) -> str:
    """SQL that evaluates ``value`` once per row and gives it a name within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_words() -> str:
    """SQL for the number of words within three-word windows that occur twice or more.

    Each window becomes one BIGINT: its hash in the high bits, its position in as many low bits
    as the text needs.  Sorting puts equal windows side by side.  Since the position takes bits from
    the hash, windows that agree there are then sorted and compared by their words.
    """
    windows = "transform(sequence(0, size(words) - 3), i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) | i)"
    alike = _beside("keys", "shiftright(x, bits) = shiftright({}, bits)")
    places = f"transform({alike}, x -> x & (shiftleft(1L, bits) - 1))"
    spelled = f"transform({places}, p -> struct(words[p] AS a, words[p + 1] AS b, words[p + 2] AS c, p AS place))"
    equal = _beside("found", "x.a = {0}.a AND x.b = {0}.b AND x.c = {0}.c")
    starts = f"transform({equal}, x -> x.place)"
    covered = "size(array_distinct(concat(starts, transform(starts, p -> p + 1), transform(starts, p -> p + 2))))"
    counted = _let("found", f"sort_array({spelled})", _let("starts", starts, covered))
    return f"CASE WHEN size(words) < 3 THEN 0 ELSE {_let('bits', 'length(bin(size(words)))', _let('keys', f'sort_array({windows})', counted))} END"


def _beside(name: str, same: str) -> str:
    """SQL for the elements ``x`` of a sorted array that are the ``same`` as the one before or after."""
    before, after = (same.format(f"get({name}, i {step} 1)") for step in "-+")
    return f"filter({name}, (x, i) -> coalesce({before}, false) OR coalesce({after}, false))"


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements that the rules read.

    A word is a run of characters other than space and the controls 0x09 to 0x0D.  A null text
    counts as empty, and all its measurements are 0.  Columns of ``docs`` with the name of a
    measurement are replaced.
    """
    own = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "length(regexp_replace(body, '[^#*$%&|<>]+', ''))",
        "n_capitals": r"length(regexp_replace(body, '[^\\p{Lu}]+', ''))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_words(),
    }
    kept = [c for c in docs.columns if c.lower() not in own]
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    body = docs.select(row, F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("body"))
    words = F.expr(f"array_remove(split(body, '{_SPACE}+'), '')").alias("words")
    lines = F.expr(r"filter(split(body, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')").alias("lines")
    parts = _computed(body, "row", [F.col("body"), words, lines])
    measured = _computed(parts, "row", [F.expr(sql).cast("long").alias(name) for name, sql in own.items()])
    return measured.select("row.*", *own)


def _computed(df: DataFrame, kept: str, columns: list[Column]) -> DataFrame:
    """Column ``kept`` and new columns, each evaluated once per row.

    A plain projection would let the optimizer copy the expressions into every later filter that
    uses them; it does not do so with what a generator returns.
    """
    return df.select(kept, F.inline(F.array(F.struct(*columns))))


def failure_bits() -> Column:
    """The rules that a measured document fails, as one bit each."""
    bits = [F.when(F.expr(sql), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, sql) in enumerate(RULES)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return total.cast("long")


def policy_mask(version: str) -> int:
    """The bits of the rules that a policy version applies."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs``, each measurement, and ``failures`` with one bit per failed rule."""
    return measure(docs, text).withColumn("failures", failure_bits())


def passes(version: str) -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablations(entries: DataFrame, version: str) -> DataFrame:
    """What each rule of a policy contributes.

    Returns one row per rule: ``rejected`` documents that fail it, and ``rejected_alone``, those
    that the policy would keep without it.  The ledger is first reduced to one count per
    combination of bits.  An empty ledger gives zero counts.
    """
    mask = policy_mask(version)
    combos = entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).count()
    rules = [(i, name) for i, (name, _) in enumerate(RULES) if mask >> i & 1]
    def fails(i: int) -> Column:
        return F.col("failed").bitwiseAND(F.lit(1 << i)) != 0

    sums = [
        F.struct(
            F.lit(name).alias("rule"),
            F.coalesce(F.sum(F.when(fails(i), F.col("count"))), F.lit(0)).alias("rejected"),
            F.coalesce(F.sum(F.when(F.col("failed") == 1 << i, F.col("count"))), F.lit(0)).alias("rejected_alone"),
        )
        for i, name in rules
    ]
    return combos.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))
