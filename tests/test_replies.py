"""Flattening saved range replies and choosing the earliest reply per window."""

import datetime as dt

from vatio.sources import replies as rp

SCHEMA = ("reply_id bigint, requested_at timestamp, metrica string, unidad string, query string, "
          "range_start timestamp, range_end timestamp, step_s int, body string")
T0 = dt.datetime(2026, 3, 2, 8, 0, 0)
T1 = dt.datetime(2026, 3, 2, 8, 5, 0)
# made-up replies: two unlabelled series, a fractional epoch, a NaN value, an error reply and a malformed body
OK = ('{"status":"success","data":{"result":['
      '{"metric":{"container_label_com_docker_compose_service":"web"},"values":[[1772438400.7,"1.5"],[1772438700,"9"]]},'
      '{"metric":{},"values":[[1772438401,"NaN"]]},{"metric":{},"values":[[1772438402,"2"]]}]}}')


def replies(spark):
    rows = [
        (1, T1, "cpu_usage", "percent", "q", T0, T1, 1, OK),
        (2, T1 + dt.timedelta(hours=1), "cpu_usage", "percent", "q", T0, T1, 1, OK),
        (3, T1, "memory_usage", "MiB", "q", T0, T1, 1, '{"status":"error","error":"timeout"}'),
        (4, T1, "memory_usage", "MiB", "q", T0, T1, 1, "not json"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_flatten_points(spark):
    out = sorted((r["reply_id"], r["instante"].second, r["contenedor"], str(r["valor"])) for r in rp.flatten(replies(spark)).collect())
    assert out == [
        (1, 0, "web", "1.5"), (1, 0, "web", "9.0"), (1, 1, "desconocido", "nan"), (1, 2, "desconocido", "2.0"),
        (2, 0, "web", "1.5"), (2, 0, "web", "9.0"), (2, 1, "desconocido", "nan"), (2, 2, "desconocido", "2.0"),
    ]
    assert sorted(r["reply_id"] for r in rp.failed_replies(replies(spark)).collect()) == [3, 4]


def test_earliest_reply_wins_and_end_is_open(spark):
    used = rp.window_points(rp.flatten(rp.first_replies(replies(spark)))).collect()
    assert {r["reply_id"] for r in used} == {1}
    assert len(used) == 3 and all(r["instante"] < T1 for r in used)
    assert {r["window_name"] for r in used} == {"metricas_20260302T080000Z_20260302T080500Z"}
