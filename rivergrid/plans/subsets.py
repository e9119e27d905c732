"""Queries over the geographic subsets of each day's cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivergrid.operators import attributes, cube, subsets
from rivergrid.operators.dimensions import SITE_METADATA_COLUMNS, SITE_TEXT_COLUMNS, sensor_metadata
from rivergrid.plans.cube import readings, site_meta
from rivergrid.plans.sql_common import READINGS_CTE, SITE_METADATA_CTE, with_ctes
from rivergrid.sources.tables import read_table

MEMBERSHIP_CTE = """
membership AS (
  SELECT 'national' AS level, CAST(NULL AS VARCHAR) AS member, familyid FROM site_meta
  UNION ALL SELECT 'huc_l1', huc_l1, familyid FROM site_meta WHERE huc_l1 <> ''
  UNION ALL SELECT 'huc_l2', huc_l2, familyid FROM site_meta WHERE huc_l2 <> ''
  UNION ALL SELECT 'huc_l3', huc_l3, familyid FROM site_meta WHERE huc_l3 <> ''
  UNION ALL SELECT 'huc_l4', substr(huc_cd, 1, 8), familyid FROM site_meta WHERE substr(huc_cd, 1, 8) <> ''
  UNION ALL SELECT 'nfie_hydro', nfie_hydro_region_num, familyid FROM site_meta
            WHERE nfie_hydro_region_num <> ''
)"""

SUBSET_FAMILIES_CTE = """
subset_fams AS (
  SELECT m.level, m.member, d.day, m.familyid,
         CAST(row_number() OVER (PARTITION BY m.level, m.member, d.day ORDER BY m.familyid) AS INTEGER) AS layer_idx
  FROM membership m JOIN (SELECT DISTINCT day, familyid FROM readings) d ON d.familyid = m.familyid
)"""


def membership(spark: SparkSession, folder: str) -> DataFrame:
    return subsets.subset_membership(site_meta(spark, folder))


def subset_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Geographic subsets of each family."""
    return membership(spark, folder)


SUBSET_MEMBERSHIP_SQL = with_ctes(SITE_METADATA_CTE, MEMBERSHIP_CTE, body="SELECT * FROM membership")


def subset_members(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct members of each level with their family counts."""
    return subsets.subset_members(membership(spark, folder))


SUBSET_MEMBERS_SQL = with_ctes(SITE_METADATA_CTE, MEMBERSHIP_CTE, body="""
SELECT level, member, count(*) AS families FROM membership WHERE member IS NOT NULL GROUP BY level, member""")


def families_by_subset(spark: SparkSession, folder: str) -> DataFrame:
    cr = readings(spark, folder)
    return subsets.subset_families(membership(spark, folder), cube.day_families(cr))


def subset_families(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the numbered families of each subset with readings."""
    return families_by_subset(spark, folder)


SUBSET_FAMILIES_SQL = with_ctes(READINGS_CTE, SITE_METADATA_CTE, MEMBERSHIP_CTE, SUBSET_FAMILIES_CTE,
                                body="SELECT * FROM subset_fams")


def cube_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Site metadata aligned to each published subset's family axis."""
    fams = families_by_subset(spark, folder)
    meta = site_meta(spark, folder)
    return fams.join(meta, "familyid").select("level", "member", "day", "layer_idx",
                                              *SITE_METADATA_COLUMNS)


CUBE_LAYERS_SQL = with_ctes(READINGS_CTE, SITE_METADATA_CTE, MEMBERSHIP_CTE, SUBSET_FAMILIES_CTE, body="""
SELECT f.level, f.member, f.day, f.layer_idx, m.*
FROM subset_fams f JOIN site_meta m ON m.familyid = f.familyid""")


def string_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Width of every text variable per published subset and day.

    Site columns and descriptions are measured in two grouped
    aggregations; both combine partially, so the national subset (every
    family) does not gather in one task.
    """
    cr = readings(spark, folder)
    fams = subsets.subset_families(membership(spark, folder), cube.day_families(cr))
    meta = site_meta(spark, folder)
    keys = ["level", "member", "day"]
    site = fams.join(meta, "familyid").groupBy(*keys).agg(
        *[F.greatest(F.max(F.coalesce(F.char_length(c), F.lit(0))), F.lit(1)).alias(c)
          for c in SITE_TEXT_COLUMNS])
    site_long = site.unpivot(keys, SITE_TEXT_COLUMNS, "variable", "width")
    desc = cube.sensor_descriptions(cube.cube_grid(cr), sensor_metadata(read_table(spark, folder, "site_assets")))
    per_param = (fams.join(desc, ["day", "familyid"])
                 .groupBy(*keys, "paramcd")
                 .agg(F.greatest(F.max(F.coalesce(F.char_length("description"), F.lit(0))), F.lit(1)).alias("width"))
                 .select(*keys, F.concat(F.lit("v"), "paramcd", F.lit("_description")).alias("variable"), "width"))
    return site_long.unionByName(per_param).select(*keys, "variable", F.col("width").cast("int"))


def _width_sql_site() -> str:
    cols = ", ".join(
        f"greatest(max(coalesce(length(m.{c}), 0)), 1) AS {c}" for c in SITE_TEXT_COLUMNS)
    return cols


STRING_WIDTHS_SQL = with_ctes(READINGS_CTE, SITE_METADATA_CTE, MEMBERSHIP_CTE, SUBSET_FAMILIES_CTE, body=f"""
SELECT level, member, day, variable, CAST(width AS INTEGER) AS width FROM (
  UNPIVOT (SELECT f.level, f.member, f.day, {_width_sql_site()}
           FROM subset_fams f JOIN site_meta m ON m.familyid = f.familyid GROUP BY f.level, f.member, f.day)
  ON {", ".join(SITE_TEXT_COLUMNS)} INTO NAME variable VALUE width)
UNION ALL
SELECT f.level, f.member, f.day, 'v' || g.paramcd || '_description' AS variable,
       CAST(greatest(max(coalesce(length(d.description), 0)), 1) AS INTEGER) AS width
FROM subset_fams f JOIN grid g ON g.day = f.day AND g.familyid = f.familyid
LEFT JOIN (SELECT {{FAMILY}} AS familyid, parm_cd, min(loc_web_ds) AS description FROM site_assets
           WHERE dd_nu IS NOT NULL GROUP BY 1, 2) d ON d.familyid = g.familyid AND d.parm_cd = g.paramcd
GROUP BY f.level, f.member, f.day, g.paramcd""".replace(
    "{FAMILY}", "agency_cd || ':' || site_no || ':00011:' || CASE WHEN length(CAST(dd_nu AS VARCHAR)) >= 5 "
                "THEN CAST(dd_nu AS VARCHAR) ELSE lpad(CAST(dd_nu AS VARCHAR), 5, '0') END"))


def variable_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Attributes of each day's cube and of the variables it has."""
    variables = cube.cube_variables(readings(spark, folder))
    return attributes.variable_attributes(variables, read_table(spark, folder, "variable_attributes"))


def output_paths(spark: SparkSession, folder: str, roots: str | dict[str, str] = "cubes") -> DataFrame:
    """Output file of each published subset and day under one root folder, or one for each level."""
    return subsets.output_paths(families_by_subset(spark, folder), roots)


OUTPUT_PATHS_SQL = with_ctes(READINGS_CTE, SITE_METADATA_CTE, MEMBERSHIP_CTE, SUBSET_FAMILIES_CTE, body="""
SELECT level, member, day,
  'cubes/' || strftime(day, '%Y-%m-%d') || '/' ||
  CASE WHEN level = 'national' THEN 'national'
       WHEN level = 'nfie_hydro' THEN 'nfie_hydro_region_num_' || member
       ELSE level || '_' || member END || '_' || strftime(day, '%Y-%m-%d') || '.nc' AS path
FROM (SELECT DISTINCT level, member, day FROM subset_fams)""")
