"""Secret scan: certain credentials by pattern, weak candidates only next to a part that completes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.llm.expressions import find_all, sha256_of
from tractkit.llm.row_ids import fill_ids, given_columns
from tractkit.session import cut_lineage
from tractkit.sources.tables import read_table

VALUE = r"[A-Za-z0-9+/_.=-]+"
ASSIGN = rf"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?{VALUE}"""
#: Certain secrets: kind, pattern and least length of the match, in the order in which kinds are reported.
CERTAIN = [("assign", ASSIGN, 0), ("access", r"AKIA[A-Z0-9]+", 18), ("hex", r"[0-9a-f]{16,}", 16)]
LEAST_VALUE = 12
#: Parts of a credential that mean little alone: temporary or role identifiers, bare key material, service addresses.
WEAK = [
    ("identifier", r"\bA(?:SIA|ROA|IDA)[A-Z0-9]{12,}"),
    ("key", r"(?<![A-Za-z0-9+/=])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}={0,2}(?![A-Za-z0-9+/=])"),
    ("endpoint", r"https?://[A-Za-z0-9.:-]+"),
]
#: Each weak kind and the kinds of which one must stand in its scope.
COMPLEMENTS = {
    "identifier": ["key", "assign"],
    "key": ["identifier", "access"],
    "endpoint": ["identifier", "access"],
}
KINDS = [kind for kind, *_ in CERTAIN] + [kind for kind, _ in WEAK]
#: Code points between the starts of two parts of one credential, at most.
SCOPE = 300
PLACEHOLDER = "[SECRET]"


def _spans(kind: str, found: Column) -> Column:
    return F.transform(
        found, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end"))
    )


def certain_spans(text: Column) -> Column:
    """``array<struct<start, rank, end>>`` of the certain secrets; rank is the place of their kind in KINDS."""
    found = []
    for kind, pattern, least in CERTAIN:
        value = lambda s: F.regexp_extract(s["value"], rf"""[:=]\x20*["']?({VALUE})$""", 1) if kind == "assign" else s["value"]
        found.append(_spans(kind, F.filter(find_all(text, pattern), lambda s: F.char_length(value(s)) >= (least or LEAST_VALUE))))
    return F.array_sort(F.concat(*found))


def scan_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``(doc_id, certain, spans)`` for every document; spans are ordered by start, then kind.

    Weak parts are joined with the parts that complete them through shared tiles of the text, twice as wide as the
    scope and overlapping by half, so a text full of parts is compared tile by tile. Null texts have no spans.
    Rows that share a doc_id share their weak spans.
    """
    text = F.coalesce("text", F.lit(""))
    weak = F.concat(*(_spans(kind, find_all(text, pattern)) for kind, pattern in WEAK))
    found = cut_lineage(documents.select("doc_id", certain_spans(text).alias("certain"), weak.alias("weak")))
    parts = found.where(F.size("weak") > 0).select("doc_id", F.explode(F.concat("certain", "weak")).alias("span")).select("doc_id", "span.*")
    tile = F.floor(F.col("start") / scope)
    tiled = parts.select("*", F.explode(F.array(tile, tile + 1)).alias("tile"))
    needs = [(KINDS.index(k), KINDS.index(other)) for k, others in COMPLEMENTS.items() for other in others]
    fits = F.lit(False)
    for one, other in needs:
        fits |= (F.col("weak.rank") == one) & (F.col("part.rank") == other)
    near = F.abs(F.col("weak.start") - F.col("part.start")) <= scope
    keys = (F.col("weak.doc_id") == F.col("part.doc_id")) & (F.col("weak.tile") == F.col("part.tile"))
    linked = (
        tiled.where(F.col("rank") >= len(CERTAIN)).alias("weak").join(tiled.alias("part"), keys & fits & near, "left_semi")
        .groupBy("doc_id").agg(F.collect_set(F.struct("start", "rank", "end")).alias("linked"))
    )
    spans = F.when(F.col("linked").isNull(), F.col("certain")).otherwise(F.array_sort(F.concat("certain", "linked")))
    return found.join(linked, "doc_id", "left").select("doc_id", "certain", spans.alias("spans"))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document of a data folder: counts of the certain kinds and all spans."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    count = lambda i: F.size(F.filter("certain", lambda s: s["rank"] == i)).cast("long").alias(f"n_{KINDS[i]}")
    return found.select(
        "doc_id", *map(count, range(len(CERTAIN))), sha256_of(describe(F.col("certain"))).alias("base_sha256"),
        describe(F.col("spans")).alias("spans"),
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with each run of overlapping spans replaced by PLACEHOLDER."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        apart = F.concat(state["out"], gap, F.lit(PLACEHOLDER))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when((span["start"] >= state["at"]), apart).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))


def redact_documents(documents: DataFrame) -> DataFrame:
    """All documents with their columns, secrets replaced in the text and ``n_chars`` brought up to date.

    Rows without a doc_id are redacted like all others.
    """
    filled = fill_ids(documents)
    found = scan_secrets(filled).where(F.size("spans") > 0).select("doc_id", "spans").dropDuplicates(["doc_id"])
    joined = filled.select("doc_id", F.struct(*given_columns(documents.columns)).alias("row")).join(found, "doc_id", "left")
    clean = F.col("spans").isNull()
    text = F.when(clean, F.col("row.text")).otherwise(redact(F.col("row.text"), F.col("spans")))
    size = F.when(clean, F.col("row.n_chars")).otherwise(F.char_length(text)) if "n_chars" in documents.columns else None
    changed = {"text": text, "n_chars": size}
    return joined.select(
        *(changed.get(f.name, F.col(f"row.`{f.name}`")).cast(f.dataType).alias(f.name) for f in documents.schema.fields)
    )
