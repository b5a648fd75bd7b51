import io
import os
import tempfile
import zipfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tractkit.plans.surroundings import archive_status, download_manifest, surroundings_rows
from tractkit.sources.archives import unpack_archives
from tractkit.sources.pages import page_links
from tractkit.streaming.surroundings import convert_pending, final_status, incremental_surroundings_conversion


def _zip(name, text, encoding):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(name, text.encode(encoding))
    return buf.getvalue()


HEADER = "CD_setor;NM_MUN;V0001;V00800;V00801;V00802;V00803;V00804;V00805;V00806;V00807\r\n"


def _archives(spark):
    # Made-up deliveries: a UTF-8 lot, a Latin-1 lot with markers and a stray ',0', and a truncated archive.
    utf8 = _zip("a.csv", HEADER + "350000001000001;SÃO JOSÉ;10;5;.;X;1,5;12,0,0;0;1;2\r\n", "utf-8")
    latin = _zip("b.CSV", HEADER + " 350000001000002 ;SÃO JOSÉ;4;4;4;4;4;4;4;4;4\r\n\r\n", "latin-1")
    broken = utf8[: len(utf8) // 2]
    ts = datetime(2025, 5, 1, tzinfo=timezone.utc)
    rows = [("lots/a.zip", len(utf8), utf8, ts), ("lots/b.ZIP", len(latin), latin, ts), ("lots/c.zip", len(broken), broken, ts)]
    return spark.createDataFrame(rows, "path string, size_bytes long, content binary, modified timestamp")


def test_unpack_detects_encoding_and_rejects_broken(spark):
    status = {r["path"]: r for r in archive_status(unpack_archives(_archives(spark))).collect()}
    assert status["lots/a.zip"]["encoding"] == "utf-8" and status["lots/a.zip"]["data_lines"] == 1
    assert status["lots/b.ZIP"]["encoding"] == "latin-1" and status["lots/b.ZIP"]["member"] == "b.CSV"
    assert status["lots/c.zip"]["readable"] is False and status["lots/c.zip"]["member"] is None
    rows = {r["cd_setor"]: r for r in surroundings_rows(unpack_archives(_archives(spark))).collect()}
    assert rows["350000001000001"]["nm_mun"] == rows["350000001000002"]["nm_mun"] == "SÃO JOSÉ"
    a = rows["350000001000001"]
    assert (a["v0001"], a["v00800"], a["v00801"], a["v00802"], a["v00803"], a["v00804"]) == (10.0, 5.0, None, None, 1.5, None)


def test_conversion_resumes_without_duplicates(spark):
    out = tempfile.mkdtemp(prefix="tractkit-conv-")
    archives = _archives(spark)
    first = convert_pending(archives.where(F.col("path") == "lots/a.zip"), out)
    rest = convert_pending(archives, out)
    again = convert_pending(archives, out)
    assert (first, rest, again) == (1, 2, 0)
    status = {r["path"]: (r["status"], r["rows"]) for r in final_status(spark, out).collect()}
    assert status == {"lots/a.zip": ("converted", 1), "lots/b.ZIP": ("converted", 1), "lots/c.zip": ("unreadable", 0)}
    data = spark.read.parquet(os.path.join(out, "data"))
    assert data.count() == 2


def test_stream_reads_folders_and_every_csv_of_an_archive(spark):
    # A made-up archive with two CSV files and a note beside them.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("note.txt", "x")
        for key in ("350000001000007", "350000001000008"):
            zf.writestr(f"{key}.csv", HEADER + f"{key};A;1;1;1;1;1;1;1;1;1\r\n")
    two = spark.createDataFrame([("lots/two.zip", bytearray(buf.getvalue()))], "path string, content binary")
    base = tempfile.mkdtemp(prefix="tractkit-stream-")
    table = f"{base}/surroundings_archives.parquet"
    _archives(spark).select("path", "content").repartition(2).write.parquet(table)
    assert incremental_surroundings_conversion(spark, base, f"{base}/out").count() == 3
    two.write.mode("append").parquet(table)
    status = {r["path"]: (r["status"], r["rows"]) for r in incremental_surroundings_conversion(spark, base, f"{base}/out").collect()}
    assert status["lots/two.zip"] == ("converted", 2) and len(status) == 4
    assert spark.read.parquet(f"{base}/out/data").count() == 4


def test_page_links_skip_comments_and_scripts(spark):
    # Made-up index page with a comment, script text, entities, an upper-case tag and a parent link.
    html = (
        '<html><body><!-- <a href="hidden.zip">x</a> --><script>var s = "<a href=\\"js.zip\\">";</script>'
        '<a href="../">up</a><A HREF="dados/">folder</A><a href="file&amp;1.ZIP">f</a>'
        "<a name=\"anchor\">no href</a><a href=' spaced.zip '>s</a><a href=\"dados/\">again</a></body></html>"
    )
    pages = spark.createDataFrame([(7, "http://example.test/", html)], "page_id long, url string, html string")
    links = [(r["position"], r["href"]) for r in page_links(pages).orderBy("position").collect()]
    assert links == [(1, "../"), (2, "dados/"), (3, "file&1.ZIP"), (4, " spaced.zip "), (5, "dados/")]


def test_manifest_flags(spark, sf001):
    rows = download_manifest(spark, sf001).collect()
    assert rows and all(r["href"] != "../" for r in rows)
    for r in rows:
        assert r["is_folder"] == r["href"].endswith("/")
        assert r["is_zip"] == r["href"].lower().endswith(".zip")
