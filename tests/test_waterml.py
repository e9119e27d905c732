"""XML responses: a brute-force parse in Python against the Spark readers."""

import datetime as dt
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from rivergrid.plans import ingest
from rivergrid.schemas import WATERML_PAYLOADS
from rivergrid.sources import waterml
from tests.conftest import data_dir

NS = "{http://ns.example.invalid/timeseries/1.1/}"


def brute_force_readings(rows):
    """Expected reading keys and values by walking each document in Python."""
    out = set()
    for request_id, attempt, status, body in rows:
        if status != 200 or body is None or not body.strip():
            continue
        try:
            root = ET.fromstring(body)
        except ET.ParseError:
            continue
        for ts in root.iter():
            if not ts.tag.endswith("timeSeries"):
                continue
            name = ts.get("name")
            for block in ts:
                if not block.tag.endswith("values"):
                    continue
                method = next((m.get("methodID") for m in block if m.tag.endswith("method")), None)
                padded = method.zfill(5) if method and method.isdigit() else None
                for v in block:
                    if not v.tag.endswith("value"):
                        continue
                    try:
                        when = dt.datetime.fromisoformat(v.get("dateTime"))
                    except (TypeError, ValueError):
                        continue
                    if when.tzinfo is None:
                        continue
                    try:
                        value = float(v.text.strip()) if v.text else None
                    except ValueError:
                        value = None
                    flag = 1 if v.get("qualifiers") == "A" else 0
                    sid = f"{name}:{padded}" if padded else None
                    out.add((request_id, attempt, sid, int(when.timestamp() * 1_000_000), value, flag))
    return out


def spark_readings(df):
    return {(r.request_id, r.attempt, r.seriesid, r.us, r.value, r.validated)
            for r in df.select("request_id", "attempt", "seriesid", F.unix_micros("ts").alias("us"),
                               "value", "validated").collect()}


def test_observations_match_brute_force(spark):
    folder = data_dir("sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/waterml_payloads.parquet")
            .select("request_id", "attempt", "http_status", "body").collect()]
    expected = brute_force_readings(rows)
    got = spark_readings(ingest.waterml_observations(spark, folder))
    assert got == expected
    assert len(got) > 100


# A made-up response exercising the dirty cases: two method blocks, an empty
# block, a 6-digit method, a non-numeric value, a missing qualifier, an
# impossible hour, and a second offset.
DOC = """<?xml version="1.0"?><ns1:timeSeriesResponse xmlns:ns1="urn:x"><ns1:timeSeries name="SYN:00000007:00060:00011">
<ns1:sourceInfo><ns1:siteName>  A &amp; B  </ns1:siteName><ns1:siteCode agencyCode="SYN">00000007</ns1:siteCode>
<ns1:geoLocation><ns1:geogLocation><ns1:latitude>40.5</ns1:latitude><ns1:longitude>-90.25</ns1:longitude></ns1:geogLocation></ns1:geoLocation>
<ns1:siteProperty name="hucCd">05010203</ns1:siteProperty><ns1:siteProperty name="countyCd">17001</ns1:siteProperty></ns1:sourceInfo>
<ns1:values><ns1:value qualifiers="A" dateTime="2031-03-30T00:00:00.000-06:00">1.5</ns1:value>
<ns1:value dateTime="2031-03-30T00:15:00.000-05:00">Ice</ns1:value>
<ns1:value qualifiers="A" dateTime="2031-03-30T25:00:00.000-06:00">2.0</ns1:value><ns1:method methodID="3"/></ns1:values>
<ns1:values><ns1:method methodID="4"/></ns1:values>
<ns1:values><ns1:value qualifiers="A e" dateTime="2031-03-30T01:00:00Z">-999999</ns1:value><ns1:method methodID="123456"/></ns1:values>
</ns1:timeSeries></ns1:timeSeriesResponse>"""


def payloads(spark):
    t = dt.datetime(2031, 3, 31, 12, tzinfo=dt.timezone.utc)
    d = dt.date(2031, 3, 30)
    rows = [(1, 1, "u", 1, d, d, t, 200, DOC), (1, 1, "u", 1, d, d, t, 200, DOC),
            (2, 1, "u", 1, d, d, t, 200, DOC[:300]), (3, 1, "u", 1, d, d, t, None, None),
            (3, 2, "u", 1, d, d, t, 503, "<html>busy</html>"), (4, 1, "u", 1, d, d, t, 200, "  \n"),
            (5, 1, "u", 1, d, d, t, 200, '<?xml version="1.0"?><r xmlns:ns1="urn:x"></r>')]
    return spark.createDataFrame(rows, WATERML_PAYLOADS)


def test_dirty_document(spark):
    parsed = waterml.parse_payloads(payloads(spark))
    obs = waterml.observations(parsed).dropDuplicates(["request_id", "attempt", "seriesid", "ts"])
    got = sorted(((r.seriesid, r.value, r.validated) for r in obs.collect()), key=repr)
    assert got == sorted([("SYN:00000007:00060:00011:00003", 1.5, 1),
                          ("SYN:00000007:00060:00011:00003", None, 0),
                          ("SYN:00000007:00060:00011:123456", -999999.0, 0)], key=repr)
    reasons = {(r.request_id, r.attempt, r.reason) for r in waterml.quarantine(parsed).collect()}
    assert reasons == {(2, 1, "malformed"), (3, 1, "no_response"), (3, 2, "http_error"), (4, 1, "empty_body")}
    info = {r.seriesid: r for r in waterml.site_info(parsed).collect()}
    assert set(info) == {"SYN:00000007:00060:00011:00003", "SYN:00000007:00060:00011:00004",
                         "SYN:00000007:00060:00011:123456"}
    r = info["SYN:00000007:00060:00011:00004"]
    assert (r.station_nm, r.agency_cd, r.site_no, r.huc_cd, r.county_cd, r.state_cd, r.dd_nu) == (
        "  A & B  ", "SYN", "00000007", "05010203", "17001", None, 4)
    assert (r.dec_lat_va, r.dec_long_va, r.familyid) == (40.5, -90.25, "SYN:00000007:00011:00004")


def test_more_text_is_parsed_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(waterml, "BYTES_PER_TASK", 10)
    responses = spark.range(100).selectExpr("id AS request_id", "1 AS attempt", "repeat('x', 50) AS body")
    assert waterml.spread(responses).rdd.getNumPartitions() == 501
    assert waterml.spread(responses, 3).rdd.getNumPartitions() == 3
