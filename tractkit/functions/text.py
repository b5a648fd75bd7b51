"""Text clean-up and parsing expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tractkit.functions.sql import ident, parse_number_sql

# A plain decimal numeral once a decimal comma has become a point.
NUMERIC_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_number(c: Column | str) -> Column:
    """True when the trimmed text, with ',' read as '.', is an optional '-', digits and optional decimals."""
    t = F.replace(F.trim(_as_col(c)), F.lit(","), F.lit("."))
    return F.coalesce(t.rlike(NUMERIC_PATTERN), F.lit(False))


def parse_number(c: Column | str) -> Column:
    """Census cell to double: trimmed, decimal comma to point, plain numerals only; markers and junk give NULL."""
    if isinstance(c, str):
        return F.expr(parse_number_sql(ident(c)))
    t = F.replace(F.trim(c), F.lit(","), F.lit("."))
    return F.when(t.rlike(NUMERIC_PATTERN), t.cast("double"))


def digits_only(c: Column | str) -> Column:
    """Keeps the digits of a text (postcodes); NULL stays NULL."""
    return F.regexp_replace(_as_col(c), r"[^0-9]", "")


def tract_key_from_double(c: Column | str) -> Column:
    """A tract key stored as a floating number (or as text with '.0') written as integer digits."""
    return _as_col(c).try_cast("decimal(20,0)").cast("string")


def _slug_text(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    ascii_only = decomposed.encode("ascii", "ignore").decode("ascii").lower()
    out = []
    pending = False
    for ch in ascii_only:
        if ("a" <= ch <= "z") or ("0" <= ch <= "9"):
            if pending and out:
                out.append("_")
            pending = False
            out.append(ch)
        else:
            pending = True
    return "".join(out)


@pandas_udf(T.StringType())
def _slug_udf(s: pd.Series) -> pd.Series:
    return s.map(_slug_text, na_action="ignore")


def slug(c: Column | str) -> Column:
    """Readable identifier of a description: NFKD, non-ASCII dropped, lower case, runs of other characters to '_'.

    Unicode compatibility decomposition has no Spark built-in, so this runs as an
    Arrow-batched helper; it is only used on the variable catalog, which does not grow.
    """
    return _slug_udf(_as_col(c))
