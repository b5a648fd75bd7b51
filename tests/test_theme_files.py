import tempfile

from tractkit.plans.silver import EXCLUDED, SUBJECTS, extract_subject_variables, silver_cells
from tractkit.plans.theme_files import theme_cells, write_theme_files

# Made-up deliveries: quoted separator, Latin-1 with CRLF and other column order, a header alone.
FILES = [
    ("a/x.csv", 'CD_SETOR;NM_MUN;V0001;SITUACAO\n 1 ;"São; José";1,5;Rural\n1;.;X;\n'.encode()),
    ("b/x.csv", "SITUACAO;v0001;NM_MUN;setor\r\nUrbana;7;Água;2\r\n".encode("latin-1")),
    ("c/x.csv", b"CD_setor;V0001\n"),
]
NAMES = {"V0001": "pessoas_v0001"}


def _files(spark, rows=FILES):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in rows], "path string, content binary")


def test_cells_of_delivered_files(spark):
    rows = [tuple(r) for r in theme_cells(_files(spark), NAMES).collect()]
    assert sorted(rows, key=str) == sorted([
        ("a/x.csv", "1", "NM_MUN", "nm_mun", "São; José", None), ("a/x.csv", "1", "V0001", "pessoas_v0001", None, 1.5),
        ("a/x.csv", "1", "SITUACAO", "situacao", "Rural", None), ("a/x.csv", "1", "NM_MUN", "nm_mun", None, None),
        ("a/x.csv", "1", "V0001", "pessoas_v0001", None, None), ("a/x.csv", "1", "SITUACAO", "situacao", None, None),
        ("b/x.csv", "2", "SITUACAO", "situacao", "Urbana", None), ("b/x.csv", "2", "V0001", "pessoas_v0001", None, 7.0),
        ("b/x.csv", "2", "NM_MUN", "nm_mun", "Água", None),
    ], key=str)


def test_lines_with_very_many_or_very_long_quoted_cells(spark):
    count = 20_000
    header = ";".join(["CD_SETOR", *(f"NM_{i}" for i in range(count))])
    line = ";".join(["7", *(f'"a;{i} ""b"""' for i in range(count - 1)), '"' + "x;" * 100_000 + '"'])  # made up
    cells = {r["code"]: r["text"] for r in theme_cells(_files(spark, [("wide.csv", f"{header}\n{line}\n".encode())]), NAMES).collect()}
    assert len(cells) == count and cells["NM_0"] == 'a;0 "b"' and cells["NM_19998"] == 'a;19998 "b"'
    assert cells["NM_19999"] == "x;" * 100_000


def test_one_table_per_file_and_restart(spark):
    out = tempfile.mkdtemp(prefix="tractkit-themes-")
    first = write_theme_files(_files(spark, FILES[:1]), NAMES, out).collect()
    assert [r["path"] for r in first] == ["a/x.csv"]
    both = {r["path"]: r["table"] for r in write_theme_files(_files(spark), NAMES, out).collect()}
    assert set(both) == {"a/x.csv", "b/x.csv", "c/x.csv"} and both["a/x.csv"] == first[0]["table"]
    assert spark.read.parquet(both["a/x.csv"]).select("cd_setor", "pessoas_v0001").collect() == [("1", 1.5), ("1", None)]
    assert spark.read.parquet(both["b/x.csv"]).select("cd_setor", "NM_MUN", "SITUACAO").collect() == [("2", "Água", "Urbana")]
    assert write_theme_files(_files(spark), NAMES, out).count() == 3


def test_subject_variables_are_the_fitting_silver_cells(spark, sf001):
    cells = silver_cells(spark, sf001).drop("theme").collect()
    want = sorted(
        (str((s, *c)) for c in cells for s, parts in SUBJECTS.items()
         if any(p in c["column_name"] for p in parts) and not any(x in c["column_name"] for x in EXCLUDED))
    )
    got = extract_subject_variables(spark, sf001).collect()
    assert {r["subject"] for r in got} <= set(SUBJECTS)
    assert sorted(str(tuple(r)) for r in got) == want
