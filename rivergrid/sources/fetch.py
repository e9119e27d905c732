"""Planning and fetching readings requests.

A request is one batch of sites for one local day.  Fetching lands every
attempt as a row (body or failure), so a recomputation never refetches and
failures are data rather than exceptions.
"""

from __future__ import annotations

import datetime as _dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivergrid.settings import DEFAULT_OFFSET, DEFAULT_PARAMS, ship_package_with_tasks

FETCH_SCHEMA = ("request_id long, attempt int, url string, fetched_at timestamp, "
                "http_status int, body string, error string")

Transport = Callable[[str], tuple]


def request_plan(batches: DataFrame, first: _dt.date, last: _dt.date, base_url: str,
                 params=DEFAULT_PARAMS, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """One request per site batch and local day, with its URL.

    ``batches`` holds ``(site_no, batch)``.  A batch has at most its fixed
    size of sites, so collecting its site list is bounded; days are a
    generated sequence, exploded without any join.
    """
    days = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))
    return batch_requests(batches.select("site_no", "batch", F.explode(days).alias("day")), base_url, params, offset)


def batch_requests(batches: DataFrame, base_url: str, params=DEFAULT_PARAMS,
                   offset: str = DEFAULT_OFFSET) -> DataFrame:
    """One request for the sites of each ``day`` and ``batch``, with its URL."""
    rows = (batches.groupBy("batch", "day").agg(F.array_sort(F.collect_list("site_no")).alias("s"))
            .select("batch", "day", F.size("s").cast("int").alias("site_count"),
                    F.array_join("s", ",").alias("sites")))
    d = F.date_format("day", "yyyy-MM-dd")
    url = F.concat(F.lit(base_url), F.lit("?format=waterml,1.1&sites="), F.col("sites"),
                   F.lit(f"&parameterCd={','.join(params)}&startDT="), d, F.lit(f"T00:00{offset}"),
                   F.lit("&endDT="), d, F.lit(f"T23:59:59{offset}"))
    return rows.select("batch", "day", "site_count", "sites", url.alias("url"))


def http_transport(timeout_s: float = 60.0) -> Transport:
    """A transport that GETs a URL and returns ``(status, body)``."""
    def get(url: str):
        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, None
    return get


def fetch_with_retry(requests: DataFrame, transport: Transport, max_attempts: int = 5,
                     pause_s: float = 1.0, parallelism: int | None = None) -> DataFrame:
    """Fetch every ``(request_id, url)``, retrying up to ``max_attempts`` times.

    Each attempt gets a fresh response; an exception becomes a row with a
    null status and the error text.  ``parallelism`` caps concurrent
    requests to the service (one connection per task).
    """
    ship_package_with_tasks()

    def run(batches):
        for pdf in batches:
            for rid, url in zip(pdf["request_id"], pdf["url"]):
                out = []
                for attempt in range(1, max_attempts + 1):
                    stamp = pd.Timestamp.now(tz="UTC")
                    try:
                        status, body = transport(url)
                        err = None
                    except Exception as exc:
                        status, body, err = None, None, repr(exc)
                    out.append((int(rid), attempt, url, stamp, status, body, err))
                    if status == 200 and body is not None:
                        break
                    if attempt < max_attempts:
                        time.sleep(pause_s)
                # One request at a time, so a task never holds the bodies of many.
                yield pd.DataFrame(out, columns=["request_id", "attempt", "url", "fetched_at",
                                                 "http_status", "body", "error"]).astype(
                    {"http_status": "Int32"})
    src = requests.select("request_id", "url")
    if parallelism:
        src = src.repartition(parallelism)
    return src.mapInPandas(run, FETCH_SCHEMA)


def retry_report(landed: DataFrame, max_attempts: int = 5, pause_s: float = 1.0) -> DataFrame:
    """Per landed request: its attempts, if one succeeded, and which retry rules were ``broken``.

    The rules are those of ``fetch_with_retry``: attempts are numbered without
    gaps, pause in between, end with the first success, and go on until then
    up to ``max_attempts``.  Bodies are not moved, and copied rows count once.
    """
    ok = F.coalesce((F.col("http_status") == 200) & F.col("body").isNotNull(), F.lit(False))
    tries = (landed.select("request_id", "attempt", "url", "fetched_at", ok.alias("ok"))
             .groupBy("request_id", "attempt").agg(F.min("url").alias("url"), F.min("fetched_at").alias("at"),
                                                   F.bool_or("ok").alias("ok")))
    earlier = F.lag("at").over(Window.partitionBy("request_id").orderBy("attempt"))
    hasty = F.unix_micros("at") - F.unix_micros(earlier) < int(pause_s * 1_000_000)
    requests = tries.withColumn("hasty", F.coalesce(hasty, F.lit(False))).groupBy("request_id").agg(
        F.min("url").alias("url"), F.count(F.lit(1)).alias("attempts"), F.max("attempt").alias("last"),
        F.bool_or("ok").alias("succeeded"), F.min(F.when(F.col("ok"), F.col("attempt"))).alias("success"),
        F.bool_or("hasty").alias("hasty"))
    rules = {"attempt missing": F.col("attempts") != F.col("last"),
             "no pause": F.col("hasty"),
             "went on after success": F.col("last") > F.col("success"),
             "gave up early": ~F.col("succeeded") & (F.col("last") < max_attempts),
             "too many attempts": F.col("last") > max_attempts}
    broken = F.array_compact(F.array(*[F.when(broke, F.lit(rule)) for rule, broke in rules.items()]))
    return requests.select("request_id", "url", "attempts", "succeeded", broken.alias("broken"))
