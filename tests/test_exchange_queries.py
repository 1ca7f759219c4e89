"""CSV round trips of the company list."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from entwine.plans import exchange
from entwine.plans.sqlfiles import read_sql
from entwine.sources.csv import read_csv, read_export, write_csv, write_export
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", ["csv_semicolon_texts", "csv_schema_inference", "clean_csv_exports"])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, name, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(exchange, name)(spark, data_dir), duck(data_dir), read_sql(name))


def test_text_round_trip_keeps_every_cell(spark, odd):
    back = exchange.csv_read_as_text(spark, odd)
    assert all(t == "string" for _, t in back.dtypes)
    con = duck(odd)
    want = con.execute("SELECT * FROM companies").fetchall()
    got = back.collect()
    assert len(got) == len(want)

    def norm(row):
        out = []
        for v in row:
            if v is None or v == "":
                out.append(None)
            elif isinstance(v, float):
                out.append("NaN" if math.isnan(v) else v)
            else:
                out.append(str(v))
        return tuple(out)

    def parse(row):
        out = list(row)
        for i in (9, 10):
            if out[i] is not None:
                out[i] = "NaN" if out[i] == "NaN" else float(out[i])
        return tuple(out)

    assert sorted(map(norm, want), key=repr) == sorted(map(parse, got), key=repr)


def test_awkward_text_survives(spark, tmp_path):
    # made-up cells for the test: quotes, separators, line breaks, padding, non-ASCII
    rows = [(1, 'say "hi"; ok', "line one\nline two"), (2, "  padded  ", "café, naïve"), (3, "", None), (4, " ", "a;b")]
    df = spark.createDataFrame(rows, "id long, name string, text string")
    for sep in (",", ";"):
        path = str(tmp_path / f"out{ord(sep)}")
        write_csv(df, path, sep=sep, mode="overwrite")
        back = {r.id: (r.name, r.text) for r in read_csv(spark, path, sep=sep, schema="id long, name string, text string").collect()}
        assert back == {1: ('say "hi"; ok', "line one\nline two"), 2: ("  padded  ", "café, naïve"), 3: (None, None), 4: (" ", "a;b")}


def test_exports_keep_every_value(spark, tmp_path):
    # made-up cells for the test: quotes, backslashes, all kinds of line breaks, padding, and look-alikes of the mark
    texts = ['"', 'a "b", c\\', '\\"', "x\ny", "x\r\ny", "x\ry", "\n", " ", "  é 中 ", "na", " NA ", "NaN", "NA,", "#", ",", "1.50", "\t"]
    numbers = [0.1, float("nan"), float("inf"), -1e-300, None]
    time = dt.datetime(2020, 3, 29, 1, 30, 0, 123457)
    rows = [(i, t, numbers[i % 5], time + dt.timedelta(days=i)) for i, t in enumerate(texts)]
    rows += [(100, "NA", 1.0, time), (101, "", 1.0, None), (102, None, None, None), (102, None, None, None)]
    df = spark.createDataFrame(rows, "id long, t string, x double, at timestamp")
    write_export(df, str(tmp_path / "export"))
    back = read_export(spark, str(tmp_path / "export"), df.schema)
    expected = [(i, None if t in ("NA", "") else t, x, at) for i, t, x, at in rows]
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, expected))
    assert any("NA" in r.value for r in spark.read.text(str(tmp_path / "export")).collect())
