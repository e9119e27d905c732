"""Tab-separated RDB listings: ``#`` comments, a header, a type row, data lines.

Bodies are split into lines with array functions and the data lines are
exploded, so a large listing is spread over rows in one narrow stage.
Fields are matched to the declared columns by header name; there is no
quoting, so ``"`` and ``#`` inside a field are literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivergrid.schemas import struct


def data_lines(payloads: DataFrame, kind: str) -> DataFrame:
    """``(request_id, header, line)`` for every data line of successful payloads."""
    p = (payloads.where((F.col("kind") == kind) & (F.col("http_status") == 200) & F.col("body").isNotNull())
         .dropDuplicates(["request_id", "kind", "url", "fetched_at", "http_status", "body"]))
    lines = F.filter(F.split(F.col("body"), r"\r?\n"), lambda l: ~l.startswith("#"))
    framed = p.select("request_id", "fetched_at", lines.alias("lines"))
    framed = framed.select("request_id", "fetched_at",
                           F.split(F.get("lines", 0), "\t", -1).alias("header"),
                           F.slice("lines", 3, F.greatest(F.size("lines") - 2, F.lit(0))).alias("data"))
    rows = framed.select("request_id", "fetched_at", "header", F.explode("data").alias("line"))
    return rows.where(F.col("line") != "")


def typed_fields(lines: DataFrame, ddl: str) -> DataFrame:
    """Fields of each line as the declared columns.

    Empty fields are null, text is kept exactly, numbers tolerate a leading
    space or a missing leading zero, dates are ``YYYY-MM-DD``; anything
    unparseable is null.
    """
    fields = F.split(F.col("line"), "\t", -1)
    cols = []
    for f in struct(ddl).fields:
        raw = F.nullif(F.get(fields, F.array_position("header", f.name).cast("int") - 1), F.lit(""))
        if isinstance(f.dataType, T.StringType):
            val = raw
        elif isinstance(f.dataType, T.DateType):
            val = F.try_to_date(F.trim(raw), "yyyy-MM-dd")
        else:
            val = F.trim(raw).try_cast(f.dataType)
        cols.append(val.alias(f.name))
    return lines.select("request_id", *cols)
