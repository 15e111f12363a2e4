"""Event-time and number parsing."""

from __future__ import annotations

import datetime as dt


from alertflow.functions import parsing


def _times(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = parsing.with_event_time(df, "t", "p").collect()
    return {r["t"]: (r["p_status"], r["p_value"]) for r in rows}


def test_time_layouts(spark):
    got = _times(spark, [
        "2025-06-05T10:00:00", "2025-06-05 10:00:00.1234567", "2025-06-05T10:00:00Z", "2025-06-05T12:00:00+02:00",
        "2025-06-05T12:00:00+0200", "06/05/2025 10:00", "2025-06-31T10:00:00", "2025-13-01T00:00:00",
        "1749081600", "yesterday", "", "   ", None, " 2025-06-05T10:00:00",
    ])
    ten = dt.datetime(2025, 6, 5, 10, 0, 0)
    assert got["2025-06-05T10:00:00"] == ("parsed", ten)
    assert got["2025-06-05 10:00:00.1234567"] == ("parsed", ten.replace(microsecond=123456))
    assert got["2025-06-05T10:00:00Z"] == ("parsed", ten)
    assert got["2025-06-05T12:00:00+02:00"] == ("parsed", ten)
    assert got["2025-06-05T12:00:00+0200"] == ("parsed", ten)
    assert got["06/05/2025 10:00"] == ("parsed", ten)
    for bad in ["2025-06-31T10:00:00", "2025-13-01T00:00:00", "1749081600", "yesterday", " 2025-06-05T10:00:00"]:
        assert got[bad] == ("bad", None), bad
    for absent in ["", "   ", None]:
        assert got[absent] == ("absent", None)


def test_numbers(spark):
    texts = [" 80", "443.0", "3.9", "-1", "-0.5", "+7", "abc", "1.5E4", "", "  ", None, "99999999999", "N/A", "007"]
    df = spark.createDataFrame([(t,) for t in texts], "n string")
    ints = {r["n"]: (r["p_status"], r["p_value"]) for r in parsing.with_integer(df, "n", "int", "p").collect()}
    assert ints[" 80"] == ("parsed", 80)
    assert ints["443.0"] == ("parsed", 443)
    assert ints["3.9"] == ("parsed", 3)
    assert ints["-1"] == ("parsed", -1)
    assert ints["-0.5"] == ("parsed", 0)
    assert ints["+7"] == ("parsed", 7)
    assert ints["007"] == ("parsed", 7)
    assert ints["99999999999"] == ("bad", None)
    for bad in ["abc", "1.5E4", "N/A"]:
        assert ints[bad] == ("bad", None)
    for absent in ["", "  ", None]:
        assert ints[absent] == ("absent", None)
    longs = {r["n"]: r["p_value"] for r in parsing.with_integer(df, "n", "bigint", "p").collect()}
    assert longs["99999999999"] == 99999999999
