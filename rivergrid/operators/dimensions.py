"""Dimension tables: series ids, site and sensor metadata, site selections.

All of these are catalog-sized (one row per sensor or site), so their
shuffles are small next to the readings'.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivergrid.functions.huc import huc_prefix, region_name, region_number
from rivergrid.functions.ids import family_id, series_id
from rivergrid.settings import DEFAULT_PARAMS

# Columns of a family's catalog rows that describe the site and sensor.
ASSET_SITE_COLUMNS = ["site_no", "dd_nu", "station_nm", "site_tp_cd", "dec_lat_va",
                      "dec_long_va", "dec_coord_datum_cd", "alt_va", "alt_datum_cd", "huc_cd"]
# Columns taken from the site inventory.
INVENTORY_COLUMNS = ["tz_cd", "agency_cd", "district_cd", "state_cd", "county_cd", "country_cd"]
SITE_METADATA_COLUMNS = (["familyid"] + ASSET_SITE_COLUMNS + INVENTORY_COLUMNS
                         + ["huc_l1", "huc_l2", "huc_l3", "nfie_hydro_region_num",
                            "nfie_hydro_region_name"])
# Text columns of site metadata, published as fixed-width character variables.
SITE_TEXT_COLUMNS = ["familyid", "site_no", "station_nm", "site_tp_cd", "dec_coord_datum_cd",
                     "alt_datum_cd", "huc_cd", "tz_cd", "agency_cd", "district_cd", "state_cd",
                     "county_cd", "country_cd", "huc_l1", "huc_l2", "huc_l3",
                     "nfie_hydro_region_num", "nfie_hydro_region_name"]


def with_series_ids(assets: DataFrame) -> DataFrame:
    """Catalog rows with ``seriesid`` and ``familyid`` (null when ``dd_nu`` is)."""
    a, s, p, m = (F.col(c) for c in ("agency_cd", "site_no", "parm_cd", "dd_nu"))
    return assets.withColumns({"seriesid": series_id(a, s, p, m), "familyid": family_id(a, s, m)})


def with_huc_levels(df: DataFrame, levels=(1, 2, 3)) -> DataFrame:
    return df.withColumns({f"huc_l{i}": huc_prefix(F.col("huc_cd"), 2 * i) for i in levels})


def with_region(df: DataFrame) -> DataFrame:
    """Adds the hydrologic region group of ``huc_l1``."""
    return df.withColumns({"nfie_hydro_region_num": region_number(F.col("huc_l1")),
                           "nfie_hydro_region_name": region_name(F.col("huc_l1"))})


def unique_sites(sites: DataFrame) -> DataFrame:
    """One inventory row per ``(agency_cd, site_no)``; repeated listings fold.

    When a site is listed with differing rows, the least row (by its
    inventory columns) is kept, so the choice is reproducible.
    """
    keep = [c for c in INVENTORY_COLUMNS if c != "agency_cd"]
    return (sites.groupBy("agency_cd", "site_no")
            .agg(F.min(F.struct(*keep)).alias("s"))
            .select("agency_cd", "site_no", *[F.col(f"s.{c}").alias(c) for c in keep]))


def site_metadata(assets: DataFrame, sites: DataFrame) -> DataFrame:
    """Per-family site dimension: catalog columns, inventory columns, HUCs, region.

    Joined on ``(agency_cd, site_no)`` after folding repeated site listings,
    so a site listed twice cannot multiply families.
    """
    fam = (with_series_ids(assets).where(F.col("familyid").isNotNull())
           .groupBy("familyid")
           .agg(F.min(F.struct("agency_cd", *ASSET_SITE_COLUMNS)).alias("a"))
           .select("familyid", F.col("a.agency_cd").alias("asset_agency"),
                   *[F.col(f"a.{c}").alias(c) for c in ASSET_SITE_COLUMNS]))
    s = unique_sites(sites)
    joined = fam.join(s, (fam["asset_agency"] == s["agency_cd"]) & (fam["site_no"] == s["site_no"]),
                      "left").drop(s["site_no"])
    out = with_region(with_huc_levels(joined))
    return out.select(*SITE_METADATA_COLUMNS)


def sensor_metadata(assets: DataFrame) -> DataFrame:
    """One row per catalog row with a method: ``familyid, parm_cd, loc_web_ds``."""
    return (with_series_ids(assets).where(F.col("dd_nu").isNotNull())
            .select("familyid", "parm_cd", "loc_web_ds"))


def hydro_regions(sites: DataFrame) -> DataFrame:
    """Each inventory row's two-digit watershed prefix and its region group."""
    return with_region(with_huc_levels(sites, (1,))).select(
        "agency_cd", "site_no", "huc_cd", "huc_l1", "nfie_hydro_region_num",
        "nfie_hydro_region_name")


def site_huc_levels(sites: DataFrame) -> DataFrame:
    """Each inventory row's 2-, 4-, 6- and 8-character watershed prefixes."""
    return with_huc_levels(sites, (1, 2, 3, 4)).select(
        "agency_cd", "site_no", "huc_cd", "huc_l1", "huc_l2", "huc_l3", "huc_l4")


def active_site_filter(sites: DataFrame, assets: DataFrame, as_of: _dt.date,
                       wanted=DEFAULT_PARAMS, lookback_days: int = 35) -> DataFrame:
    """Sites with a catalog row of a wanted code ending within the lookback."""
    cutoff = as_of - _dt.timedelta(days=lookback_days)
    recent = (assets.where(F.col("parm_cd").isin(list(wanted)) & (F.col("end_date") >= F.lit(cutoff)))
              .select("agency_cd", "site_no"))
    return (sites.select("agency_cd", "site_no").distinct()
            .join(recent, ["agency_cd", "site_no"], "left_semi"))


def global_rank(df: DataFrame, key: str, rank_col: str = "rank", prefix: int = 5,
                within: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the 1-based position of each row in ascending ``key`` order.

    ``key`` is a unique text, or unique for each value of the columns
    ``within``, which are then ranked by themselves.  Rows are numbered among those with the same
    first ``prefix`` characters, and the rows of smaller prefixes are added.
    Both depend on the key alone, so a task that runs again gives the same
    ranks, and no single task holds all rows (a global ``row_number`` window
    would).
    """
    rows = df.withColumn("_prefix", F.substring(key, 1, prefix))
    counts = rows.groupBy(*within, "_prefix").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*within).orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*within, "_prefix", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy(*within, "_prefix").orderBy(key))
    return (rows.withColumn("_place", place).join(offsets, [*within, "_prefix"])
            .withColumn(rank_col, (F.col("_offset") + F.col("_place")).cast("long"))
            .drop("_prefix", "_place", "_offset"))


def site_batches(sites: DataFrame, n: int) -> DataFrame:
    """Distinct site numbers in byte order, batch ``ceil(i / n)``."""
    distinct = sites.where(F.col("site_no").isNotNull()).select("site_no").distinct()
    ranked = global_rank(distinct, "site_no", "_i")
    return ranked.select("site_no", F.ceil(F.col("_i") / F.lit(n)).cast("int").alias("batch"))


def seeded_sample(df: DataFrame, key: str, n: int, seed: str, rank_col: str = "rank") -> DataFrame:
    """The ``n`` distinct keys with the smallest ``md5(seed || key)``, ranked.

    A reproducible stand-in for a random sample; plans as a distributed
    top-k, so no more than ``n`` rows per partition reach the final sort.
    """
    cand = df.where(F.col(key).isNotNull()).select(key).distinct()
    digest = F.md5(F.concat(F.lit(seed), F.col(key)).cast("binary"))
    top = cand.withColumn("_d", digest).orderBy("_d", F.col(key)).limit(n)
    w = Window.orderBy("_d", F.col(key))
    return top.select(key, F.row_number().over(w).cast("int").alias(rank_col))


def refreshed_rows(stored: DataFrame, harvested: DataFrame, answered: DataFrame, key: str) -> DataFrame:
    """``stored`` with everything that was asked for and answered replaced by ``harvested``.

    ``answered`` lists the values of ``key`` covered by usable responses.
    Stored rows of other values stay, so a failed request loses nothing.
    ``kept`` marks them.
    """
    kept = stored.join(answered.select(key).distinct(), key, "left_anti").select(*stored.columns)
    return (kept.withColumn("kept", F.lit(True))
            .unionByName(harvested.select(*stored.columns).withColumn("kept", F.lit(False))).distinct())


def refreshed_sensors(assets: DataFrame, sites: DataFrame) -> DataFrame:
    """Each sensor of a refreshed catalog, if only stored rows have it, and if its site is in the inventory."""
    sensors = (assets.groupBy("agency_cd", "site_no", "parm_cd", "dd_nu").agg(F.bool_and("kept").alias("kept"))).alias("a")
    listed = sites.select("agency_cd", "site_no").distinct().withColumn("listed", F.lit(True)).alias("s")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("agency_cd", "site_no")]
    return sensors.join(listed, same[0] & same[1], "left").select(
        "a.*", F.coalesce("listed", F.lit(False)).alias("in_inventory"))
