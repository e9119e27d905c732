"""Column functions on small hand-built rows, including edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from rivergrid.functions import huc, ids, quality, times

UTC = dt.timezone.utc


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_local_day_boundaries(spark):
    rows = [(dt.datetime(2031, 3, 2, 5, 59, 59, 500000, tzinfo=UTC),),
            (dt.datetime(2031, 3, 2, 6, 0, 0, tzinfo=UTC),),
            (dt.datetime(1969, 12, 31, 23, 0, 0, tzinfo=UTC),)]
    got = one(spark, rows, "ts timestamp", times.local_day(F.col("ts"), "-06:00"))
    assert got == [dt.date(2031, 3, 1), dt.date(2031, 3, 2), dt.date(1969, 12, 31)]
    got = one(spark, rows, "ts timestamp", times.local_day(F.col("ts"), "-03:30"))
    assert got == [dt.date(2031, 3, 2), dt.date(2031, 3, 2), dt.date(1969, 12, 31)]


def test_epoch_seconds_half_even(spark):
    base = dt.datetime(2031, 3, 1, tzinfo=UTC)
    rows = [(base + dt.timedelta(microseconds=us),) for us in (500000, 1500000, 1499999, 2500001)]
    rows.append((dt.datetime(1969, 12, 31, 23, 59, 58, 500000, tzinfo=UTC),))
    got = one(spark, rows, "ts timestamp", times.epoch_seconds(F.col("ts")))
    b = int(base.timestamp())
    assert got == [b, b + 2, b + 1, b + 3, -2]


def test_iso_to_epoch_offsets_and_bad_text(spark):
    texts = ["2031-03-30T00:00:00.000-06:00", "2031-03-30T06:00:00Z", "2031-03-30T01:00:00-0500",
             "2031-03-30T25:00:00-06:00", "2031-03-30T00:00:00", "1960-01-01T00:00:00.5+00:00", None]
    got = one(spark, [(t,) for t in texts], "s string", times.iso_to_epoch(F.col("s")))
    e = int(dt.datetime(2031, 3, 30, 6, tzinfo=UTC).timestamp())
    assert got == [e, e, e, None, None, -315619200, None]


def test_epoch_to_iso(spark):
    got = one(spark, [(0,), (1932616800,), (-1,)], "t long", times.epoch_to_iso(F.col("t")))
    assert got == ["1970-01-01T00:00:00+0000", "2031-03-30T06:00:00+0000", "1969-12-31T23:59:59+0000"]


def test_wall_clock(spark):
    rows = [(dt.datetime(2031, 3, 30, 6, 0, 0, 250000, tzinfo=UTC),)]
    assert one(spark, rows, "ts timestamp", times.wall_clock(F.col("ts"), "-06:00")) == [
        dt.datetime(2031, 3, 30, 0, 0, 0, 250000)]
    assert one(spark, rows, "ts timestamp", times.wall_clock(F.col("ts"), "-03:30")) == [
        dt.datetime(2031, 3, 30, 2, 30, 0, 250000)]


def test_offset_minutes():
    assert times.offset_minutes("-06:00") == -360
    assert times.offset_minutes("-03:30") == -210
    assert times.offset_minutes("05:45") == 345


def test_minus_duration(spark):
    ts = dt.datetime(2031, 3, 31, 12, 0, tzinfo=UTC)
    rows = [(ts, p) for p in ("P5W", "p1m", "PT1M", "P1Y2M3DT4H5M6S", "P", "PT", "P1DT", "5W", None)]
    got = one(spark, rows, "ts timestamp, p string", times.minus_duration(F.col("ts"), F.col("p")))
    assert got[0] == dt.datetime(2031, 2, 24, 12, 0)
    assert got[1] == dt.datetime(2031, 2, 28, 12, 0)          # March 31 minus a month clamps
    assert got[2] == dt.datetime(2031, 3, 31, 11, 59)
    assert got[3] == dt.datetime(2030, 1, 28, 7, 54, 54)
    assert got[4:] == [None] * 5


def test_url_param(spark):
    urls = ["https://h/x?a=1&period=P5W", "https://h/x?period=PT1H&b=2", "https://h/x?b=2", None]
    assert one(spark, [(u,) for u in urls], "u string", times.url_param(F.col("u"), "period")) == [
        "P5W", "PT1H", None, None]


def test_ids(spark):
    rows = [("HWS", "00000001", "00060", 3), ("HWS", "000000704456038", "00065", 123456),
            ("RCA", "00000002", "00060", None), (None, "00000002", "00060", 1)]
    df = spark.createDataFrame(rows, "a string, s string, p string, m int")
    got = df.select(ids.series_id(F.col("a"), F.col("s"), F.col("p"), F.col("m")),
                    ids.family_id(F.col("a"), F.col("s"), F.col("m"))).collect()
    assert [tuple(r) for r in got] == [
        ("HWS:00000001:00060:00011:00003", "HWS:00000001:00011:00003"),
        ("HWS:000000704456038:00065:00011:123456", "HWS:000000704456038:00011:123456"),
        (None, None), (None, None)]


def test_family_from_name(spark):
    rows = [("HWS:00000001:00060:00011", "14"), ("HWS:00000001:00060:00011", "123456"),
            ("HWS:00000001:00060:00011", "x1"), ("HWS:00000001:00060:00011", None)]
    got = one(spark, rows, "n string, m string", ids.family_id_from_name(F.col("n"), F.col("m")))
    assert got == ["HWS:00000001:00011:00014", "HWS:00000001:00011:123456", None, None]


def test_validated_flag_and_sentinel(spark):
    qs = ["A", "A e", "A [4]", "a", " A", "P", None]
    assert one(spark, [(q,) for q in qs], "q string", quality.validated_flag(F.col("q"))) == [
        1, 0, 0, 0, 0, 0, 0]
    vals = [(-999999.0,), (1.5,), (None,), (-999999.5,)]
    assert one(spark, vals, "v double", quality.mask_sentinel(F.col("v"))) == [None, 1.5, None, -999999.5]


def test_huc_and_regions(spark):
    codes = ["05010203", "14", "190100", "", None, "5", "180100021234"]
    df = spark.createDataFrame([(c,) for c in codes], "h string")
    l1 = huc.huc_prefix(F.col("h"), 2)
    got = df.select(l1, huc.huc_prefix(F.col("h"), 8), huc.region_number(l1), huc.region_name(l1)).collect()
    assert [tuple(r) for r in got] == [
        ("05", "05010203", "08", "Mississippi"), ("14", "14", "15", "Colorado"),
        ("19", "190100", None, None), ("", "", None, None), (None, None, None, None),
        ("5", "5", None, None), ("18", "18010002", "18", "California")]
