"""Geographic subsets of the published cube.

Each family belongs to the national subset and to one member of each
watershed level and of the region grouping.  Membership is a narrow
``explode`` of the site dimension, so it needs no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivergrid.functions.huc import huc_prefix
from rivergrid.functions.naming import level_root, output_path


def subset_membership(site_meta: DataFrame) -> DataFrame:
    """``(level, member, familyid)``: national plus every non-empty member."""
    levels = F.array(
        F.struct(F.lit("national").alias("level"), F.lit(None).cast("string").alias("member")),
        F.struct(F.lit("huc_l1").alias("level"), F.col("huc_l1").alias("member")),
        F.struct(F.lit("huc_l2").alias("level"), F.col("huc_l2").alias("member")),
        F.struct(F.lit("huc_l3").alias("level"), F.col("huc_l3").alias("member")),
        F.struct(F.lit("huc_l4").alias("level"), huc_prefix(F.col("huc_cd"), 8).alias("member")),
        F.struct(F.lit("nfie_hydro").alias("level"), F.col("nfie_hydro_region_num").alias("member")),
    )
    rows = site_meta.select("familyid", F.explode(levels).alias("m")).select("m.level", "m.member", "familyid")
    keep = (F.col("level") == "national") | (F.col("member").isNotNull() & (F.col("member") != ""))
    return rows.where(keep)


def subset_members(membership: DataFrame) -> DataFrame:
    """Distinct non-empty members of each level with their family counts."""
    return (membership.where(F.col("member").isNotNull())
            .groupBy("level", "member").agg(F.count("*").alias("families")))


def subset_families(membership: DataFrame, day_families: DataFrame) -> DataFrame:
    """Per day, the families of each subset with readings, numbered by id.

    ``day_families`` holds ``(day, familyid)`` of families with any reading.
    The numbering window is per ``(level, member, day)``; its largest group,
    the national subset, holds one row per published family of that day, a
    catalog-sized bound.
    """
    rows = membership.join(day_families, "familyid")
    w = Window.partitionBy("level", "member", "day").orderBy(F.col("familyid"))
    return rows.select("level", "member", "day", "familyid",
                       F.row_number().over(w).cast("int").alias("layer_idx"))


def output_paths(subsets: DataFrame, roots: str | dict[str, str]) -> DataFrame:
    """File path of each ``(level, member, day)`` under the root folder, or that of its level."""
    keys = subsets.select("level", "member", "day").distinct()
    return keys.withColumn("path", output_path(level_root(roots, F.col("level")), F.col("level"),
                                               F.col("member"), F.col("day")))


def cube_digests(rows: DataFrame, axis: DataFrame) -> DataFrame:
    """``layers``, ``times`` and a ``digest`` of the contents of each ``(level, member, day)``.

    Digests are equal if the time axis, the parameters, the families and all
    values and flags are.  They don't depend on the order of the rows, so
    they combine before the shuffle and no cube gathers in one task.
    """
    content = F.transform("cells", lambda c: F.struct(c["ts_idx"], c["value"].isNull(), c["value"], c["validated"]))
    days = axis.groupBy("day").agg(F.count("*").cast("int").alias("times"),
                                   F.bit_xor(F.xxhash64("time")).alias("axis_digest"))
    return (rows.withColumn("a", F.xxhash64("familyid", "paramcd", content))
            .withColumn("b", F.xxhash64(F.lit("second"), "familyid", "paramcd", content))
            .groupBy("level", "member", "day")
            .agg(F.max("layer_idx").alias("layers"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
            .join(days, "day")
            .select("level", "member", "day", "layers", "times", F.concat_ws(":", "a", "b", "axis_digest").alias("digest")))


def cube_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every old and new cube with its ``change``: ``new``, ``removed``, ``changed`` or ``unchanged``.

    Both hold ``layers``, ``times`` and ``digest``; a removed cube has no layers and no times.
    """
    o, n = old.alias("o"), new.alias("n")
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ("level", "member", "day")]
    change = (F.when(F.col("o.digest").isNull(), "new").when(F.col("n.digest").isNull(), "removed")
              .when(F.col("o.digest") != F.col("n.digest"), "changed").otherwise("unchanged"))
    return o.join(n, same[0] & same[1] & same[2], "full").select(
        *[F.coalesce(f"n.{c}", f"o.{c}").alias(c) for c in ("level", "member", "day")], change.alias("change"),
        *[F.coalesce(f"n.{c}", F.lit(0)).alias(c) for c in ("layers", "times")], F.col("n.digest").alias("digest"))
