"""Zip archives read member by member, a bounded number of lines at a time."""

import io
import zipfile

import pandas as pd

from vatio.sources import archives

HEADER = "fecha,consumo,generacion,hora_dia,idexcel\n"


def packed(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return out.getvalue()


def test_a_large_member_comes_in_parts():
    n = 2 * archives.LINES + 5
    content = packed({"z/generacion_energia.csv": b"x\n", "a/generacion_energia.csv": b"line \xff\r\n" * n + b"end", "a/notes.txt": b"\n\n"})
    batch = pd.DataFrame({"path": ["p.zip"], "content": [content]})
    parts = list(archives._member_lines(archives.ENERGY_MEMBER)([batch]))
    assert [len(p) for p in parts] == [archives.LINES, archives.LINES, 6]
    rows = pd.concat(parts)
    assert set(rows["member"]) == {"a/generacion_energia.csv"} and rows["line_no"].tolist() == list(range(1, n + 2))
    assert rows["line"].iloc[0] == "line �\r" and rows["line"].iloc[-1] == "end"
    everything = pd.concat(archives._member_lines()([batch]))
    assert everything.groupby("member").size().to_dict() == {"a/generacion_energia.csv": n + 1, "a/notes.txt": 2, "z/generacion_energia.csv": 1}


def test_first_energy_member_is_typed(spark, tmp_path):
    row = "2024-01-01 05:00:00,1.5,,5,7\n"
    (tmp_path / "a.zip").write_bytes(packed({"b/generacion_energia.csv": HEADER + row, "c/generacion_energia.csv": HEADER + row * 2}))
    (tmp_path / "b.zip").write_bytes(packed({"other.csv": HEADER + row}))
    got = archives.load_zipped_csv(spark, str(tmp_path), relative_to=str(tmp_path)).collect()
    assert [(r["archive"], r["member"], r["line_no"], float(r["consumo"]), r["generacion"], r["idexcel"]) for r in got] == [("/a.zip", "b/generacion_energia.csv", 2, 1.5, None, 7)]
