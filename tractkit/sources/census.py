"""Raw census theme tables and their typed (silver) form.

A theme table has one row per tract, a key column whose spelling differs per
theme, text columns prefixed ``CD_``/``NM_`` and measure columns named by census
code. All raw cells are text.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractkit.functions.sql import ident, parse_number_sql
from tractkit.sources.tables import path_exists, table_path

# Theme name -> key column as spelled in the raw table.
THEME_KEYS = {
    "basic": "CD_SETOR",
    "demography": "CD_setor",
    "literacy": "CD_SETOR",
    "households": "setor",
    "income": "CD_SETOR",
    "deaths": "CD_SETOR",
    "kinship": "CD_SETOR",
}

THEMES = list(THEME_KEYS)


def _codes(prefix: str, start: int, end: int, width: int) -> list[str]:
    return [f"{prefix}{i:0{width}d}" for i in range(start, end + 1)]


# Census codes each theme is expected to carry; used when a theme or a code is absent.
THEME_CODES = {
    "basic": ["AREA_KM2"] + _codes("V", 1, 7, 4),
    "demography": ["V01006", "V01007"] + _codes("V", 1031, 1041, 5) + _codes("V", 1012, 1014, 5)
    + _codes("V", 1317, 1321, 5),
    "literacy": _codes("V", 644, 656, 5) + _codes("V", 748, 760, 5),
    "households": _codes("V", 17, 20, 5) + ["V00111", "V00112", "V00309", "V00310", "V00397", "V00398"]
    + _codes("V", 232, 235, 5) + _codes("V", 516, 523, 5) + _codes("V", 588, 595, 5) + _codes("V", 618, 623, 5),
    "income": _codes("V", 6001, 6005, 5),
    "deaths": ["V01226", "V01227", "V01228"] + _codes("V", 1231, 1233, 5),
    "kinship": _codes("V", 1042, 1051, 5),
}


def is_text_column(name: str) -> bool:
    return name.startswith("CD_") or name.startswith("NM_")


def raw_theme(spark: SparkSession, data_dir: str, theme: str) -> DataFrame | None:
    """The raw theme table, or None when it was not delivered."""
    path = table_path(data_dir, f"census_{theme}")
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def measure_columns(raw: DataFrame, theme: str) -> list[str]:
    key = THEME_KEYS[theme]
    return [c for c in raw.columns if c != key and not is_text_column(c)]


def text_columns(raw: DataFrame, theme: str) -> list[str]:
    key = THEME_KEYS[theme]
    return [c for c in raw.columns if c != key and is_text_column(c)]


def typed_theme(raw: DataFrame, theme: str, codes: set[str] | None = None) -> DataFrame:
    """Silver form keyed by ``cd_setor``: text columns kept, measures parsed to double under their upper-case code.

    Rows that repeat a key are copies, so each column's greatest value stands for them; a column that a job leaves
    out is never read. With ``codes``, only the columns named there (in upper case) are kept. The aggregation
    hash-partitions by key, which the later key joins reuse.
    """
    measures = measure_columns(raw, theme)
    texts = text_columns(raw, theme)
    if codes is not None:
        measures = [m for m in measures if m.upper() in codes]
        texts = [t for t in texts if t.upper() in codes]
    typed = raw.selectExpr(
        f"trim({ident(THEME_KEYS[theme])}) AS cd_setor",
        *[ident(t) for t in texts],
        *[f"{parse_number_sql(ident(c))} AS {ident(c.upper())}" for c in measures],
    )
    kept = [*texts, *(c.upper() for c in measures)]
    return typed.groupBy("cd_setor").agg(*[F.max(ident(c)).alias(c) for c in kept]) if kept else typed.distinct()


def empty_typed_theme(spark: SparkSession, theme: str) -> DataFrame:
    """A typed theme with no rows, standing in for a theme that was not delivered."""
    fields = [T.StructField("cd_setor", T.StringType())] + [
        T.StructField(c, T.DoubleType()) for c in THEME_CODES[theme]
    ]
    return spark.createDataFrame([], T.StructType(fields))


def load_typed_themes(
    spark: SparkSession, data_dir: str, themes: list[str], codes: set[str] | None = None
) -> dict[str, DataFrame]:
    """Typed themes by name; a theme that was not delivered becomes an empty typed table."""
    out = {}
    for theme in themes:
        raw = raw_theme(spark, data_dir, theme)
        out[theme] = empty_typed_theme(spark, theme) if raw is None else typed_theme(raw, theme, codes)
    return out


ALL_CODES = sorted({c for codes in THEME_CODES.values() for c in codes})


# Spellings of the tract key across deliveries.
KEY_ALIASES = ["CD_SETOR", "CD_setor", "setor", "code_tract", "COD_SETOR", "id_setor"]


def normalize_key(df: DataFrame, aliases: list[str] | None = None) -> DataFrame:
    """Renames the tract key to ``cd_setor`` (trimmed text).

    The key is the first column named by an alias; failing that, the first
    column when every non-NULL value is 15 or more digits (checked with one
    aggregate). A key stored as a floating number is written as integer digits.
    """
    names = aliases or KEY_ALIASES
    found = next((c for c in names if c in df.columns), None)
    if found is None:
        first = df.columns[0]
        ok = df.agg(F.bool_and(F.trim(F.col(first).cast("string")).rlike("^[0-9]{15,}$")).alias("ok")).collect()[0]["ok"]
        if not ok:
            raise ValueError("no tract key column found")
        found = first
    dtype = dict(df.dtypes)[found]
    if dtype in ("double", "float") or dtype.startswith("decimal"):
        key = F.col(found).try_cast("decimal(20,0)").cast("string")
    else:
        key = F.trim(F.col(found).cast("string"))
    others = [F.col(f"`{c}`") for c in df.columns if c != found]
    return df.select(key.alias("cd_setor"), *others)
