"""Energy reports, line parsing, ids and sampling."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vatio.operators import energy as en

SCHEMA = "id bigint, fecha timestamp, consumo decimal(10,3), generacion decimal(10,3), hora_dia int, idexcel int"
LINES = "archive string, member string, line_no int, line string"


@pytest.fixture
def readings(spark):
    rows = [
        (1, dt.datetime(2024, 1, 1, 0, 0, 0), Decimal("1.000"), Decimal("2.000"), 0, 1),
        (2, dt.datetime(2024, 12, 31, 23, 59, 59), Decimal("3.000"), None, 23, 1),
        (3, dt.datetime(2025, 1, 1, 0, 0, 0), Decimal("2.000"), Decimal("4.500"), 0, 2),
        (4, None, None, Decimal("1.250"), None, 2),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_total_and_hourly(readings):
    assert readings.transform(en.total_generation).first()[0] == Decimal("7.750")
    got = [tuple(r) for r in en.hourly_profile(readings).collect()]
    assert got == [
        (0, Decimal("1.5000000"), Decimal("3.2500000")),
        (23, Decimal("3.0000000"), None),
        (None, None, Decimal("1.2500000")),
    ]


def test_closed_date_range_and_complete_rows(readings):
    ids = [r["id"] for r in en.between_dates(readings, "2024-01-01 00:00:00", "2024-12-31 23:59:59").collect()]
    assert ids == [1, 2]
    assert en.complete_rows(readings).count() == 2


def test_line_verdicts(spark):
    # made-up archive lines covering each validation reason
    member = "datos/generacion_energia.csv"
    rows = [
        ("a.zip", member, 1, "﻿fecha,consumo,generacion,hora_dia,idexcel"),
        ("a.zip", member, 2, '"2024-01-01 10:00:00",1.5,2.000,10,7\r'),
        ("a.zip", member, 3, ""),
        ("a.zip", member, 4, "2024-01-01 11:00:00,1.5,2.0,11"),
        ("a.zip", member, 5, "31/02/2025 10:00,1.5,2.0,11,7"),
        ("a.zip", member, 6, '2024-01-01 12:00:00,"1,5",2.0,12,7'),
        ("a.zip", member, 7, "2024-01-01 13:00:00,1.5,2.0,x,7"),
        ("a.zip", member, 8, "2024-01-01 14:00:00,,N/A,14,7"),
        ("a.zip", member, 9, "2024-01-01 15:00:00,,,15,7"),
        ("a.zip", "z/generacion_energia.csv", 2, "2024-01-01 16:00:00,1,1,16,7"),
        ("a.zip", "notas.txt", 1, "hola"),
    ]
    verdicts = en.line_verdicts(spark.createDataFrame(rows, LINES))
    got = {r["line_no"]: r["motivo"] for r in verdicts.collect()}
    assert got == {2: "ok", 3: "vacia", 4: "campos", 5: "fecha", 6: "numero", 7: "entero", 8: "numero", 9: "ok"}
    ok = {r["line_no"]: r for r in verdicts.where("motivo = 'ok'").collect()}
    assert ok[2]["consumo"] == Decimal("1.500") and ok[2]["idexcel"] == 7
    assert ok[9]["consumo"] is None and ok[9]["generacion"] is None


def test_csv_rows_are_lenient(spark):
    member = "generacion_energia.csv"
    rows = [
        ("a.zip", member, 1, "fecha,consumo,generacion,hora_dia,idexcel"),
        ("a.zip", member, 2, "2024-01-01 10:00:00,N/A,2.0,10,7,extra"),
        ("a.zip", member, 3, "  "),
        ("b.zip", "x/" + member, 2, "2024-01-01 10:00:00,1"),
    ]
    out = {(r["archive"], r["line_no"]): r for r in en.csv_rows(spark.createDataFrame(rows, LINES)).collect()}
    assert set(out) == {("a.zip", 2), ("b.zip", 2)}
    assert out[("a.zip", 2)]["consumo"] is None and out[("a.zip", 2)]["idexcel"] == 7
    assert out[("b.zip", 2)]["consumo"] == Decimal("1.000") and out[("b.zip", 2)]["hora_dia"] is None


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_ids_do_not_depend_on_split(spark, parts):
    df = spark.range(0, 1000).select(
        (F.col("id") % 7).cast("string").alias("archive"), (F.col("id") * 13 % 1000).cast("int").alias("line_no")
    ).repartition(parts)
    out = en.dense_rank_ids(df, ["archive", "line_no"], start=5, partitions=parts + 2).collect()
    ranked = sorted(out, key=lambda r: (r["archive"], r["line_no"]))
    assert [r["id"] for r in ranked] == list(range(5, 1005))


def test_seed_sample_is_exact_and_stable(spark):
    rows = [(i, dt.datetime(2024, 1, 1), Decimal("1.000"), Decimal("1.000") if i % 5 else None, 1, 1) for i in range(1, 600)]
    df = spark.createDataFrame(rows, SCHEMA)
    a = sorted(r["id"] for r in en.seed_sample(df.repartition(1), 200, 9).collect())
    b = sorted(r["id"] for r in en.seed_sample(df.repartition(5), 200, 9).collect())
    assert a == b and len(a) == 200 and len(set(a)) == 200 and all(i % 5 for i in a)
    assert en.seed_sample(df, 5000, 9).count() == 480


def test_augment_rules(spark, readings):
    seeds = en.seed_sample(readings, 200, 1)
    out = en.augment(seeds, 2000, seed=1, as_of="2026-03-02 08:00:00").collect()
    assert len(out) == 2000
    by_ex = {(1, 0): [], (2, 0): []}
    for r in out:
        assert 0 <= r["hora_dia"] <= 23 and r["hora_dia"] == r["fecha"].hour
    base = {Decimal("1.000"): dt.datetime(2024, 1, 1), Decimal("2.000"): dt.datetime(2025, 1, 1)}
    for r in out:
        seed_c = Decimal("1.000") if r["idexcel"] == 1 else Decimal("2.000")
        days = (r["fecha"] - base[seed_c]).days
        assert 1 <= days <= 365 and r["fecha"].time() == base[seed_c].time()
        assert float(seed_c) * 0.85 - 0.001 <= float(r["consumo"]) <= float(seed_c) * 1.15 + 0.001
    again = en.augment(en.seed_sample(readings.repartition(3), 200, 1), 2000, seed=1).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))


def test_load_csv_binds_by_position(spark, tmp_path):
    from vatio.sources.energy_files import load_csv

    path = tmp_path / "generacion_energia.csv"
    # made-up readings: one good, one with an unparsable amount, one with a quoted time
    path.write_text(
        "fecha,consumo,generacion,hora_dia,idexcel\n"
        "2024-01-01 10:00:00,1.5,2.000,10,7\n"
        "2024-01-01 11:00:00,N/A,2.000,11,7\n"
        '"2024-01-01 12:00:00",3,,12,7\n'
    )
    rows = load_csv(spark, str(path)).drop("file_path").collect()
    assert [tuple(r) for r in rows] == [
        (dt.datetime(2024, 1, 1, 10), Decimal("1.500"), Decimal("2.000"), 10, 7),
        (dt.datetime(2024, 1, 1, 11), None, Decimal("2.000"), 11, 7),
        (dt.datetime(2024, 1, 1, 12), Decimal("3.000"), None, 12, 7),
    ]


def test_zipped_csv_takes_first_member(spark, tmp_path):
    import zipfile

    from vatio.sources.archives import load_zipped_csv

    # made-up archive: the data member, a second copy in a later folder, and a text member
    with zipfile.ZipFile(tmp_path / "planta.zip", "w") as zf:
        zf.writestr("a/generacion_energia.csv", "﻿fecha,consumo,generacion,hora_dia,idexcel\n2024-01-01 10:00:00,1.5,2.0,10,7\r\n\n")
        zf.writestr("b/generacion_energia.csv", "fecha,consumo,generacion,hora_dia,idexcel\n2024-01-02 10:00:00,9,9,10,7\n")
        zf.writestr("leeme.txt", "hola\n")
    rows = load_zipped_csv(spark, str(tmp_path), relative_to=str(tmp_path)).collect()
    assert [(r["archive"], r["member"], r["line_no"], r["consumo"], r["hora_dia"]) for r in rows] == [
        ("/planta.zip", "a/generacion_energia.csv", 2, Decimal("1.500"), 10)
    ]
