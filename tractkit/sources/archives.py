"""Zipped CSV deliveries: open each archive, detect its text encoding, split it into cells.

Opening a zip file and decoding bytes has no Spark built-in, so each archive
is unpacked by an Arrow-batched map over the archive table (one archive holds
one lot of at most a few hundred lines). Typing, naming and joining the cells
happen afterwards in Spark.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

UNPACKED = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("lines", T.ArrayType(T.ArrayType(T.StringType()))),
])


def decode_text(data: bytes) -> tuple[str, str]:
    """UTF-8 when every byte sequence is valid UTF-8, else Latin-1."""
    try:
        return data.decode("utf-8"), "utf-8"
    except UnicodeDecodeError:
        return data.decode("latin-1"), "latin-1"


def unpack_archive(path: str, content: bytes | None, sep: str = ";") -> list[dict]:
    """Header and non-empty data lines of each CSV member, or one row with the reason why the archive cannot be read.

    An archive without CSV files is read by its first member.
    """
    unread = {"path": path, "readable": False, "reason": None, "member": None, "encoding": None, "header": None,
              "lines": None}
    try:
        with zipfile.ZipFile(io.BytesIO(bytes(content))) as zf:
            names = [n for n in zf.namelist() if not n.endswith("/")]
            if not names:
                return [unread | {"reason": "empty archive"}]
            csv_names = [n for n in names if n.lower().endswith(".csv")]
            members = [(name, zf.read(name)) for name in csv_names or names[:1]]
    except Exception as exc:  # a corrupt archive is recorded, never fatal
        return [unread | {"reason": f"{type(exc).__name__}: {exc}"}]
    return [{"path": path, "readable": True, "reason": None, "member": name, **_member_lines(data, sep)} for name, data in members]


def _member_lines(data: bytes, sep: str) -> dict:
    text, encoding = decode_text(data)
    lines = [ln for ln in text.replace("\r\n", "\n").replace("\r", "\n").split("\n")]
    header = lines[0].lstrip("\ufeff").split(sep) if lines else []
    body = [ln.split(sep) for ln in lines[1:] if ln != ""]
    return {"encoding": encoding, "header": header, "lines": body}


def _unpack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = [row for p, c in zip(pdf["path"], pdf["content"]) for row in unpack_archive(p, c)]
        yield pd.DataFrame(rows, columns=[f.name for f in UNPACKED.fields])


def unpack_archives(archives: DataFrame) -> DataFrame:
    """``(path, content)`` rows to one unpacked row per CSV file (see ``UNPACKED``)."""
    return archives.select("path", "content").mapInPandas(_unpack_batches, UNPACKED)
