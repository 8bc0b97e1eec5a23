"""Text normalisation used by the reports: error classes and statement fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An error class is the bracketed code that opens an error message, e.g. "[DIVIDE_BY_ZERO]".
ERROR_CLASS_PATTERN = r"^\[([^\]]*)\]"


def error_class(message: Column) -> Column:
    """Bracketed code at the very start of an error message, else 'OTHER'."""
    return F.when(message.rlike(ERROR_CLASS_PATTERN),
                  F.regexp_extract(message, ERROR_CLASS_PATTERN, 1)).otherwise(F.lit("OTHER"))


def fingerprint(text: Column) -> Column:
    """Normalised statement shape: comments dropped, literals replaced by '?', case and
    white space folded, so that executions of one query shape share a fingerprint."""
    out = F.regexp_replace(text, r"--[^\r\n]*", "")
    out = F.regexp_replace(out, r"(?s)/\*.*?\*/", "")
    out = F.regexp_replace(out, r"'[^']*'", "?")
    out = F.regexp_replace(out, r"(?U)(?<![\w])\d+(?:\.\d+)?", "?")
    out = F.lower(out)
    out = F.regexp_replace(out, r"(?U)\s+", " ")
    return F.trim(out)
