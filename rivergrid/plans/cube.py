"""Queries over the daily cube built from stored reading arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivergrid.functions.times import epoch_to_iso
from rivergrid.operators import cube
from rivergrid.operators.dimensions import sensor_metadata, site_metadata
from rivergrid.plans.readings import merged_once, upserted
from rivergrid.plans.sql_common import READINGS_CTE, SITE_METADATA_CTE, with_ctes
from rivergrid.settings import DEFAULT_OFFSET
from rivergrid.sources.tables import read_table


def readings(spark: SparkSession, folder: str, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Upserted readings with local day and rounded epoch time."""
    return cube.cube_readings(upserted(spark, folder), offset)


def readings_once(spark: SparkSession, folder: str, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """The same, merged once for queries that use them for the axis, the grid and the cells."""
    return cube.cube_readings(merged_once(spark, folder, offset), offset)


def site_meta(spark: SparkSession, folder: str) -> DataFrame:
    return site_metadata(read_table(spark, folder, "site_assets"),
                         read_table(spark, folder, "active_sites"))


def time_axis(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's shared time axis, numbered from 1."""
    return cube.time_axis(readings(spark, folder))


TIME_AXIS_SQL = with_ctes(READINGS_CTE, body="SELECT day, ts_idx, time FROM axis")


def time_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First and last instant and axis length of each day's cube."""
    return cube.time_coverage(cube.time_axis(readings(spark, folder)))


TIME_COVERAGE_SQL = with_ctes(READINGS_CTE, body="""
SELECT day, min(time) AS first_time, max(time) AS last_time, CAST(count(*) AS INTEGER) AS times
FROM axis GROUP BY day""")


def axis_iso(spark: SparkSession, folder: str) -> DataFrame:
    """Each axis time rendered as ISO-8601 text in UTC."""
    return cube.time_axis(readings(spark, folder)).withColumn("iso", epoch_to_iso(F.col("time")))


EPOCH_TO_ISO_SQL = with_ctes(READINGS_CTE, body="""
SELECT day, ts_idx, time, strftime(make_timestamp(time * 1000000), '%Y-%m-%dT%H:%M:%S') || '+0000' AS iso
FROM axis""")


def cube_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Variable names of each day's cube."""
    return cube.cube_variables(readings_once(spark, folder))


CUBE_VARIABLES_SQL = with_ctes(READINGS_CTE, body="""
SELECT d.day, v.variable FROM (SELECT DISTINCT day FROM readings) d,
  (SELECT unnest(['time', 'familyid', 'site_no', 'dd_nu', 'station_nm', 'site_tp_cd', 'dec_lat_va',
     'dec_long_va', 'dec_coord_datum_cd', 'alt_va', 'alt_datum_cd', 'huc_cd', 'tz_cd', 'agency_cd',
     'district_cd', 'state_cd', 'county_cd', 'country_cd', 'huc_l1', 'huc_l2', 'huc_l3',
     'nfie_hydro_region_num', 'nfie_hydro_region_name']) AS variable) v
UNION ALL
SELECT day, 'v' || paramcd || s AS variable
FROM (SELECT DISTINCT day, paramcd FROM readings), (SELECT unnest(['_value', '_validated', '_description']) AS s)""")


def padded_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The dense family x time x parameter grid of each day as long rows."""
    cr = readings_once(spark, folder)
    axis = cube.time_axis(cr)
    return cube.padded_readings(cube.grid_cells(cr, axis), axis)


PADDED_READINGS_SQL = with_ctes(READINGS_CTE, body="SELECT * FROM padded")


def padded_region_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Dense daily readings of every sensor in a hydrologic region group."""
    regions = (site_meta(spark, folder).where(F.col("nfie_hydro_region_num").isNotNull())
               .select("familyid", "nfie_hydro_region_num", "nfie_hydro_region_name"))
    cr = readings_once(spark, folder)
    axis = cube.time_axis(cr)
    sparse = cube.grid_cells(cr, axis).join(regions, "familyid")
    return cube.padded_readings(sparse, axis, carry=("nfie_hydro_region_num", "nfie_hydro_region_name"))


PADDED_REGION_READINGS_SQL = with_ctes(READINGS_CTE, SITE_METADATA_CTE, body="""
SELECT m.nfie_hydro_region_num, m.nfie_hydro_region_name, p.day, p.familyid, p.paramcd, p.time,
       p.value, p.validated
FROM padded p JOIN site_meta m ON p.familyid = m.familyid
WHERE m.nfie_hydro_region_num IS NOT NULL""")


def value_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One array of values per day, family and parameter, aligned to the axis."""
    return cube.cube_matrix(readings_once(spark, folder)).select("day", "familyid", "paramcd", "values")


VALUE_MATRIX_SQL = with_ctes(READINGS_CTE, body="""
SELECT day, familyid, paramcd, list(value ORDER BY time) AS values FROM padded
GROUP BY day, familyid, paramcd""")


def validated_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One array of approval flags per day, family and parameter."""
    return cube.cube_matrix(readings_once(spark, folder)).select("day", "familyid", "paramcd", "flags")


VALIDATED_MATRIX_SQL = with_ctes(READINGS_CTE, body="""
SELECT day, familyid, paramcd, list(validated ORDER BY time) AS flags FROM padded
GROUP BY day, familyid, paramcd""")


def sensor_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor location text of every series of each day's grid."""
    sensors = sensor_metadata(read_table(spark, folder, "site_assets"))
    return cube.sensor_descriptions(cube.cube_grid(readings_once(spark, folder)), sensors)


SENSOR_DESCRIPTIONS_SQL = with_ctes(READINGS_CTE, SITE_METADATA_CTE, body="""
SELECT g.day, g.familyid, g.paramcd, d.description
FROM grid g LEFT JOIN (
  SELECT familyid, parm_cd, min(loc_web_ds) AS description
  FROM (SELECT agency_cd || ':' || site_no || ':00011:' ||
               CASE WHEN length(CAST(dd_nu AS VARCHAR)) >= 5 THEN CAST(dd_nu AS VARCHAR)
                    ELSE lpad(CAST(dd_nu AS VARCHAR), 5, '0') END AS familyid, parm_cd, loc_web_ds
        FROM site_assets WHERE dd_nu IS NOT NULL)
  GROUP BY familyid, parm_cd) d ON d.familyid = g.familyid AND d.parm_cd = g.paramcd""")


def families_with_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and parameter, published families with a real value."""
    return cube.families_with_data(readings(spark, folder), site_meta(spark, folder))


FAMILIES_WITH_DATA_SQL = with_ctes(READINGS_CTE, SITE_METADATA_CTE, body="""
SELECT DISTINCT day, paramcd, familyid FROM readings
WHERE value IS NOT NULL AND value <> -999999 AND familyid IN (SELECT familyid FROM site_meta)""")


def sample_families(with_data: DataFrame, k: int = 10, seed: str = "0") -> DataFrame:
    """Per day and parameter, up to ``k`` of the families in seeded-md5 order.

    Plans as a window group limit: each partition keeps only its ``k`` best
    rows per group before the shuffle.
    """
    digest = F.md5(F.concat(F.lit(seed), F.col("familyid")))
    w = Window.partitionBy("day", "paramcd").orderBy(digest, F.col("familyid"))
    return with_data.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def audit_sample(spark: SparkSession, folder: str, k: int = 10, seed: str = "0") -> DataFrame:
    """Per day and parameter, up to ``k`` families with data, reproducibly."""
    return sample_families(families_with_data(spark, folder), k, seed)


AUDIT_SAMPLE_SQL = with_ctes(READINGS_CTE, SITE_METADATA_CTE, body="""
SELECT * FROM (
  SELECT day, paramcd, familyid,
         CAST(row_number() OVER (PARTITION BY day, paramcd ORDER BY md5('0' || familyid), familyid) AS INTEGER) AS rank
  FROM (SELECT DISTINCT day, paramcd, familyid FROM readings
        WHERE value IS NOT NULL AND value <> -999999 AND familyid IN (SELECT familyid FROM site_meta)))
WHERE rank <= 10""")


def day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and series, the share of the day's axis instants holding a reading."""
    cr = readings_once(spark, folder)
    return cube.day_completeness(cr, cube.time_axis(cr))


DAY_COMPLETENESS_SQL = with_ctes(READINGS_CTE, body="""
SELECT r.day, r.familyid, r.paramcd, CAST(r.readings AS INTEGER) AS readings, a.times,
       r.readings / a.times AS share, r.first_time, r.last_time
FROM (SELECT day, familyid, paramcd, count(DISTINCT time) AS readings, min(time) AS first_time,
             max(time) AS last_time
      FROM readings GROUP BY day, familyid, paramcd) r
JOIN (SELECT day, CAST(count(*) AS INTEGER) AS times FROM axis GROUP BY day) a ON a.day = r.day""")
