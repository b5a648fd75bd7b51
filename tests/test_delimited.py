import os
import tempfile

from tractkit.plans.silver import convert_new_files, silver_from_delimited


def _write(path, text, encoding):
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))


def test_latin1_and_utf8_files_become_one_typed_theme(spark):
    folder = tempfile.mkdtemp(prefix="tractkit-csv-")
    # Small made-up theme files: one UTF-8, one Latin-1, CRLF line ends, markers and a decimal comma.
    _write(os.path.join(folder, "a.csv"), "CD_SETOR;NM_MUN;V06001;V06004\r\n350000001000001;SÃO JOSÉ;10;1234,5\r\n", "utf-8")
    _write(os.path.join(folder, "b.csv"), "CD_SETOR;NM_MUN;V06001;V06004\r\n350000001000002;SÃO JOSÉ;X;.\r\n", "latin-1")
    catalog = spark.createDataFrame(
        [("Renda", 1, 1, "V06001", "Responsáveis"), ("Renda", 1, 2, "V06004", "Rendimento médio")],
        "sheet string, sheet_no int, row_no int, code string, description string",
    )
    df = silver_from_delimited(spark, "income", [os.path.join(folder, f) for f in ("a.csv", "b.csv")], catalog)
    rows = {r["cd_setor"]: r.asDict() for r in df.collect()}
    assert rows["350000001000001"]["NM_MUN"] == "SÃO JOSÉ"
    assert rows["350000001000002"]["NM_MUN"] == "SÃO JOSÉ"
    assert rows["350000001000001"]["rendimento_medio_v06004"] == 1234.5
    assert rows["350000001000002"]["responsaveis_v06001"] is None

    out = tempfile.mkdtemp(prefix="tractkit-silver-")
    paths = [os.path.join(folder, "a.csv"), os.path.join(folder, "b.csv")]
    assert set(convert_new_files(spark, "income", paths, catalog, out).values()) == {"written"}
    assert set(convert_new_files(spark, "income", paths, catalog, out).values()) == {"skipped"}
