"""Planning harvests and comparing what they bring with what is stored."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivergrid.functions.times import local_day, url_param
from rivergrid.operators.dimensions import global_rank, with_series_ids
from rivergrid.settings import DEFAULT_OFFSET, DEFAULT_PARAMS
from rivergrid.sources import waterml

SITE_KEY = ["agency_cd", "site_no"]


def usable_listings(payloads: DataFrame) -> DataFrame:
    """Areas (``area_cd``) whose site listing arrived, even one without sites."""
    return (payloads.where((F.col("kind") == "sites") & (F.col("http_status") == 200) & F.col("body").isNotNull())
            .select("area_cd").distinct())


def inventory_changes(old: DataFrame, new: DataFrame, listed: DataFrame) -> DataFrame:
    """Sites that differ between the stored inventory and a new harvest.

    ``change`` is ``added``, ``changed``, ``gone`` (no longer in the listing of
    its area) or ``unlisted`` (the area has no usable listing in ``listed``).
    A field differs if its sets of values do; null and empty text are the same.
    """
    def value(field: T.StructField) -> Column:
        column = F.col(field.name)
        # A struct, because sets leave out plain nulls.
        return F.struct(F.nullif(column, F.lit("")) if isinstance(field.dataType, T.StringType) else column + 0)

    fields = sorted((f for f in old.schema.fields if f.name not in SITE_KEY), key=lambda f: f.name)
    known = listed.select(F.col("area_cd").alias("state_cd"), F.lit(True).alias("listed"))
    rows = (old.join(known, "state_cd", "left").withColumn("is_new", F.lit(False))
            .unionByName(new.withColumns({"is_new": F.lit(True), "listed": F.lit(None).cast("boolean")})))
    rows = rows.where(F.col("agency_cd").isNotNull() & F.col("site_no").isNotNull())
    sets = [F.array_sort(F.collect_set(F.when(F.col("is_new") == side, value(f)))).alias(f"{f.name}_{side}")
            for f in fields for side in (False, True)]
    sites = rows.groupBy(*SITE_KEY).agg(
        F.bool_or("is_new").alias("has_new"), F.bool_and("is_new").alias("only_new"),
        F.bool_and(F.coalesce("listed", F.lit(False))).alias("listed"), *sets)
    differing = F.concat_ws(",", *[F.when(F.col(f"{f.name}_False") != F.col(f"{f.name}_True"), F.lit(f.name))
                                   for f in fields])
    change = (F.when(F.col("only_new"), "added").when(F.col("has_new"), "changed")
              .when(F.col("listed"), "gone").otherwise("unlisted"))
    return (sites.select(*SITE_KEY, change.alias("change"), differing.alias("fields"))
            .where("change <> 'changed' OR fields <> ''")
            .withColumn("fields", F.when(F.col("change") == "changed", F.col("fields"))))


def inventory_requests(areas: DataFrame, batches: DataFrame, base_url: str, wanted=DEFAULT_PARAMS,
                       lookback: str = "P5W") -> DataFrame:
    """One site listing per harvested area and one series catalog per site batch.

    Ids are odd for listings and even for catalogs, in the order of areas and
    batches, so the same tables always give the same ids.
    """
    # The table of areas is a dictionary, so one task can number it.
    number = F.row_number().over(Window.orderBy("area_cd")).cast("long")
    listings = areas.where("harvested").select(
        (2 * number - 1).alias("request_id"), F.lit("sites").alias("kind"), "area_cd",
        F.lit(None).cast("int").alias("batch"), F.lit(None).cast("int").alias("site_count"),
        F.lit(None).cast("string").alias("sites"),
        F.concat(F.lit(f"{base_url}?format=rdb&siteOutput=expanded&stateCd="), "area_cd",
                 F.lit(f"&period={lookback}&parameterCd={','.join(wanted)}")).alias("url"))
    catalogs = batches.groupBy("batch").agg(F.array_sort(F.collect_list("site_no")).alias("s")).select(
        (2 * F.col("batch").cast("long")).alias("request_id"), F.lit("assets").alias("kind"),
        F.lit(None).cast("string").alias("area_cd"), "batch", F.size("s").alias("site_count"),
        F.array_join("s", ",").alias("sites"),
        F.concat(F.lit(f"{base_url}?format=rdb&seriesCatalogOutput=true&outputDataTypeCd=iv&sites="),
                 F.array_join("s", ",")).alias("url"))
    return listings.unionByName(catalogs)


def uncovered_batches(sites: DataFrame, parsed: DataFrame, first: _dt.date, last: _dt.date, n: int) -> DataFrame:
    """``(day, site_no, batch)`` of the sites that no usable response covers, ``n`` to a batch."""
    covered = waterml.usable(parsed).select(
        F.explode(F.filter(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY")),
                           lambda d: d.between(F.col("start_date"), F.col("end_date")))).alias("day"),
        url_param(F.col("url"), "sites").alias("sites"))
    covered = covered.select("day", F.explode(F.split("sites", ",")).alias("site_no")).distinct()
    days = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))
    wanted = (sites.where(F.col("site_no").isNotNull()).select("site_no").distinct()
              .select(F.explode(days).alias("day"), "site_no"))
    left = global_rank(wanted.join(covered, ["day", "site_no"], "left_anti"), "site_no", "_i", within=("day",))
    return left.select("day", "site_no", F.ceil(F.col("_i") / F.lit(n)).cast("int").alias("batch"))


def silent_sensors(arrivals: DataFrame, assets: DataFrame, wanted=DEFAULT_PARAMS,
                   offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Per day with readings, the catalogued sensors of the ``wanted`` codes that sent none.

    Readings are reduced to one row per sensor and day before they are
    shuffled; a sensor's days are then taken from the list of all days.
    """
    seen = (arrivals.where(F.col("ts").isNotNull() & F.col("seriesid").isNotNull())
            .select("seriesid", local_day(F.col("ts"), offset).alias("day")).distinct())
    days = sorted(r["day"] for r in seen.select("day").distinct().collect())
    sensors = (with_series_ids(assets).where(F.col("parm_cd").isin(list(wanted)) & F.col("seriesid").isNotNull())
               .select("seriesid", "familyid", F.col("parm_cd").alias("paramcd")).distinct())
    per_sensor = seen.groupBy("seriesid").agg(F.collect_set("day").alias("seen"))
    all_days = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    silent = F.when(F.col("seen").isNull(), all_days).otherwise(F.array_except(all_days, F.col("seen")))
    return sensors.join(per_sensor, "seriesid", "left").select(
        F.explode(silent).alias("day"), "seriesid", "familyid", "paramcd")
