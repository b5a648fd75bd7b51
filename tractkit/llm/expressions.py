"""Column expressions that the text operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and in whatever lambda ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter. Texts without other letters take the faster ``lower``."""
    plain = F.char_length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def spaced_words(text: Column) -> Column:
    """Lower-case words between ASCII white space; a null text has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")


def find_all(text: Column, pattern: str) -> Column:
    """``array<struct<start, end, value>>`` of the leftmost non-overlapping matches, in code points, end exclusive.

    What stands between two matches comes from splitting by the same pattern, so lengths add up to places.
    """
    spans = "array<struct<start:int,end:int,value:string>>"

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.char_length(match["value"])
        span = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def locate(parts: Column) -> Column:
        matches = F.transform(
            parts["values"],
            lambda value, i: F.struct(F.char_length(F.get(parts["gaps"], i)).alias("gap"), value.alias("value")),
        )
        start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))
        return F.aggregate(matches, start, add, lambda state: state["spans"])

    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"))
    return F.when(text.rlike(pattern), bind(parts, locate)).otherwise(F.array().cast(spans))


def sha256_of(text: Column) -> Column:
    """Lower-case hex digest of a string's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)
