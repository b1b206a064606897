"""CSV ingest: columns taken by header name, values parsed to the table types, bad fields stop the load."""

from __future__ import annotations

import datetime as dt

import pytest

from decoupling.sources.sinks import ingest_csv, read_current
from decoupling.sources.tables import PRICES


def write_text(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text)


def test_columns_are_taken_by_name(spark, tmp_path):
    # Made-up rows in another column order, with an extra column, a date with a
    # time part, a volume written as a float, and empty (missing) fields.
    text = (
        "volume,symbol,extra,close,date,adj_close,low,high,open\n"
        "1200.0,ABC,x,10.5,2024-01-02 00:00:00,10.4,10.1,10.9,10.2\n"
        "1300,ABC,y,,2024-01-03,,10.0,10.8,\n"
        ",XYZ,z,3.25,2024-01-03,3.2,3.1,3.3,3.15\n"
    )
    write_text(tmp_path / "csv", "part-0.csv", text)
    out = ingest_csv(spark, str(tmp_path / "csv"), PRICES, str(tmp_path / "table"))
    assert out.columns == PRICES.fieldNames()
    rows = {(r["date"], r["symbol"]): r for r in out.collect()}
    first = rows[(dt.date(2024, 1, 2), "ABC")]
    assert (first["open"], first["high"], first["low"], first["close"], first["adj_close"], first["volume"]) == (10.2, 10.9, 10.1, 10.5, 10.4, 1200)
    second = rows[(dt.date(2024, 1, 3), "ABC")]
    assert second["close"] is None and second["open"] is None and second["volume"] == 1300
    assert rows[(dt.date(2024, 1, 3), "XYZ")]["volume"] is None
    assert len(rows) == 3


def test_a_missing_column_is_an_error(spark, tmp_path):
    write_text(tmp_path / "csv", "part-0.csv", "date,symbol,close\n2024-01-02,ABC,1.0\n")
    with pytest.raises(ValueError, match="lacks columns"):
        ingest_csv(spark, str(tmp_path / "csv"), PRICES, str(tmp_path / "table"))


def test_an_unparseable_field_keeps_the_previous_table(spark, tmp_path):
    header = "date,symbol,open,high,low,close,adj_close,volume\n"
    write_text(tmp_path / "good", "part-0.csv", header + "2024-01-02,ABC,1,2,0.5,1.5,1.5,10\n")
    ingest_csv(spark, str(tmp_path / "good"), PRICES, str(tmp_path / "table"))
    # Made-up corrupt field: a close that is not a number.
    write_text(tmp_path / "bad", "part-0.csv", header + "2024-01-02,ABC,1,2,0.5,n/a,1.5,10\n")
    with pytest.raises(Exception, match="unparseable close"):
        ingest_csv(spark, str(tmp_path / "bad"), PRICES, str(tmp_path / "table"))
    kept = read_current(spark, str(tmp_path / "table"), PRICES).collect()
    assert [r["close"] for r in kept] == [1.5]
