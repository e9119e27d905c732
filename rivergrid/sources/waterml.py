"""Time-series XML responses: parsing, quarantine and flattening.

Each landed response row carries a whole XML document in ``body``.  The
document is parsed by Spark's ``from_xml`` against a declared schema (no
inference, so codes keep their leading zeros); a document that is not
well-formed lands in the corrupt-record column and is quarantined rather
than failing the job.  Flattening is ``posexplode`` per level (series ->
method block -> value), so one row per reading comes out of one narrow
stage, with its position kept as an arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivergrid.functions.ids import family_id_from_name, method_number, series_id_from_name
from rivergrid.functions.quality import validated_flag
from rivergrid.functions.times import parse_iso_instant

_S = T.StringType()

VALUE = T.StructType([T.StructField("_VALUE", _S), T.StructField("_qualifiers", _S),
                      T.StructField("_dateTime", _S)])
BLOCK = T.StructType([T.StructField("value", T.ArrayType(VALUE)),
                      T.StructField("method", T.StructType([T.StructField("_methodID", _S)]))])
PROPERTY = T.StructType([T.StructField("_name", _S), T.StructField("_VALUE", _S)])
SOURCE_INFO = T.StructType([
    T.StructField("siteName", _S),
    T.StructField("siteCode", T.StructType([T.StructField("_VALUE", _S), T.StructField("_agencyCode", _S)])),
    T.StructField("geoLocation", T.StructType([T.StructField("geogLocation", T.StructType([
        T.StructField("latitude", _S), T.StructField("longitude", _S)]))])),
    T.StructField("siteProperty", T.ArrayType(PROPERTY)),
])
SERIES = T.StructType([T.StructField("_name", _S), T.StructField("sourceInfo", SOURCE_INFO),
                       T.StructField("values", T.ArrayType(BLOCK))])
DOCUMENT = T.StructType([T.StructField("timeSeries", T.ArrayType(SERIES)),
                         T.StructField("_corrupt_record", _S)])

XML_OPTIONS = {"ignoreNamespace": "true", "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": "_corrupt_record", "ignoreSurroundingSpaces": "false"}

PAYLOAD_KEYS = ["request_id", "attempt", "fetched_at"]

# Text of responses that one task parses, about.
BYTES_PER_TASK = 16_000_000


def spread(payloads: DataFrame, tasks: int | None = None) -> DataFrame:
    """Spread landed responses over tasks before parsing.

    Responses are few and large (megabytes each); a compact landed file is
    read by one task, so parsing would run on one core.  Hashing on the
    request key spreads the CPU-bound parse over the cluster.  The number of
    tasks grows with the text, so that none gets more of it.
    """
    n = tasks
    if n is None:
        size = payloads.agg(F.sum(F.octet_length("body"))).first()[0] or 0
        n = max(payloads.sparkSession.sparkContext.defaultParallelism, size // BYTES_PER_TASK + 1)
    return payloads.repartition(n, "request_id", "attempt")


def parse_payloads(payloads: DataFrame, tasks: int | None = None) -> DataFrame:
    """Payload rows with their parsed document and, for unusable ones, a reason.

    ``reason`` is checked in order: ``no_response`` (null status),
    ``http_error`` (status not 200), ``empty_body`` (null or blank body),
    ``malformed`` (not well-formed XML).  Usable rows have a null reason.
    """
    payloads = spread(payloads, tasks)
    blank = F.col("body").isNull() | F.col("body").rlike(r"^\s*$")
    ok_status = F.col("http_status") == 200
    doc = F.when(ok_status & ~blank, F.from_xml(F.col("body"), DOCUMENT, XML_OPTIONS))
    # The one-element explode is an optimizer barrier: filters and field
    # accesses read the parsed column instead of re-parsing the body.
    parsed = payloads.select(*[c for c in payloads.columns if c != "body"],
                             blank.alias("_blank"), F.explode(F.array(doc)).alias("doc"))
    reason = (F.when(F.col("http_status").isNull(), "no_response")
              .when(~ok_status, "http_error")
              .when(F.col("_blank"), "empty_body")
              .when(F.col("doc").isNull() | F.col("doc._corrupt_record").isNotNull(), "malformed"))
    return parsed.withColumn("reason", reason).drop("_blank")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Unusable payloads: ``(request_id, attempt, http_status, fetched_at, reason)``.

    Landed copies (equal rows) are reported once.
    """
    return (parsed.where(F.col("reason").isNotNull())
            .select("request_id", "attempt", "http_status", "fetched_at", "reason").distinct())


def usable(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def method_blocks(parsed: DataFrame) -> DataFrame:
    """One row per method block of every usable document, with its position."""
    series = usable(parsed).select(*PAYLOAD_KEYS, F.posexplode("doc.timeSeries").alias("series_pos", "s"))
    blocks = series.select(*PAYLOAD_KEYS, "series_pos", F.col("s._name").alias("series_name"),
                           F.col("s.sourceInfo").alias("info"),
                           F.posexplode("s.values").alias("block_pos", "b"))
    return blocks.select(*PAYLOAD_KEYS, "series_pos", "series_name", "info", "block_pos",
                         F.col("b.method._methodID").alias("method_id"), F.col("b.value").alias("vals"))


def value_elements(parsed: DataFrame) -> DataFrame:
    """One row per value element of every usable document, with its position."""
    blocks = method_blocks(parsed)
    return blocks.select(*PAYLOAD_KEYS, "series_pos", "series_name", "block_pos", "method_id",
                         F.posexplode("vals").alias("value_pos", "v"))


def observations(parsed: DataFrame) -> DataFrame:
    """Readings of usable documents, keyed like the observation table.

    Elements whose time is not ISO-8601 with an offset are dropped; a value
    that is not a number becomes null; ``imported`` and ``updated`` are the
    fetch time.  ``arrival`` orders readings by fetch, request, attempt and
    position in the document.
    """
    v = value_elements(parsed)
    ts = parse_iso_instant(F.col("v._dateTime"))
    out = v.select(
        ts.alias("ts"),
        series_id_from_name(F.col("series_name"), F.col("method_id")).alias("seriesid"),
        family_id_from_name(F.col("series_name"), F.col("method_id")).alias("familyid"),
        F.get(F.split("series_name", ":"), 2).alias("paramcd"),
        F.trim(F.col("v._VALUE")).try_cast("double").alias("value"),
        validated_flag(F.col("v._qualifiers")).alias("validated"),
        F.col("fetched_at").alias("imported"), F.col("fetched_at").alias("updated"),
        "request_id", "attempt",
        F.struct("fetched_at", "request_id", "attempt", "series_pos", "block_pos", "value_pos").alias("arrival"),
    )
    return out.where(F.col("ts").isNotNull())


def _property(info: Column, name: str) -> Column:
    return F.get(F.filter(info["siteProperty"], lambda p: p["_name"] == F.lit(name)), 0)["_VALUE"]


def site_info(parsed: DataFrame) -> DataFrame:
    """Per method block, the site description the response gives."""
    b = method_blocks(parsed)
    info = F.col("info")
    return b.select(
        "request_id", "attempt", "fetched_at",
        family_id_from_name(F.col("series_name"), F.col("method_id")).alias("familyid"),
        series_id_from_name(F.col("series_name"), F.col("method_id")).alias("seriesid"),
        info["siteCode"]["_agencyCode"].alias("agency_cd"),
        info["siteCode"]["_VALUE"].alias("site_no"),
        info["siteName"].alias("station_nm"),
        _property(info, "siteTypeCd").alias("site_tp_cd"),
        _property(info, "hucCd").alias("huc_cd"),
        _property(info, "stateCd").alias("state_cd"),
        _property(info, "countyCd").alias("county_cd"),
        method_number(F.col("method_id")).cast("int").alias("dd_nu"),
        F.trim(info["geoLocation"]["geogLocation"]["latitude"]).try_cast("double").alias("dec_lat_va"),
        F.trim(info["geoLocation"]["geogLocation"]["longitude"]).try_cast("double").alias("dec_long_va"),
    )


def fetch_outcomes(payloads: DataFrame) -> DataFrame:
    """Per request: attempts made, the last attempt and status, and success."""
    p = payloads.select("request_id", "attempt", "http_status",
                        ((F.col("http_status") == 200) & F.col("body").isNotNull()).alias("ok"))
    return p.groupBy("request_id").agg(
        F.count_distinct("attempt").cast("int").alias("attempts"),
        F.max("attempt").alias("last_attempt"),
        F.max_by("http_status", "attempt").alias("last_status"),
        F.coalesce(F.bool_or("ok"), F.lit(False)).alias("succeeded"))
