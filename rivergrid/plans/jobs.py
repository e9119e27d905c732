"""End-to-end jobs: store readings, publish cubes, build dimensions.

Each job writes its outputs under a root folder (by default a fresh folder
under the cluster's shared scratch folder, ``spark.checkpoint.dir``) and
returns what it wrote, read back.  Intermediate results that later stages
reuse are written and read back rather than recomputed, which also keeps
lineage short when executors are lost.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivergrid.functions.ids import site_of_family
from rivergrid.functions.naming import output_path
from rivergrid.functions.times import local_day, url_param
from rivergrid.operators import attributes, cube, subsets, upsert
from rivergrid.operators.dimensions import (refreshed_rows, refreshed_sensors, seeded_sample, sensor_metadata,
                                            site_batches, site_metadata)
from rivergrid.operators.inventory import parameter_frequency
from rivergrid.plans.dimensions import param_codes_load
from rivergrid.plans.ingest import rdb_asset_scan, rdb_site_scan
from rivergrid.plans.sql_common import READINGS_CTE, SITE_METADATA_CTE, UPSERTED_CTE, with_ctes
from rivergrid.settings import DEFAULT_OFFSET, new_job_dir
from rivergrid.sources import observation_table as obs_table
from rivergrid.sources import fetch, publication, rdb, waterml
from rivergrid.sources.tables import read_table

OBSERVATION_OUT = ["ts", "seriesid", "familyid", "paramcd", "value", "validated", "imported",
                   "updated", "day"]


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return root.rstrip("/") if root else new_job_dir(spark, name)


# ---------------------------------------------------------------- readings

def store_arrivals(spark: SparkSession, arrivals: DataFrame, root: str,
                   offset: str = DEFAULT_OFFSET, batch: str = "all") -> str:
    """Upsert arrivals into ``root/observations``; null keys go to ``root/rejects``."""
    versions = upsert.as_versions(arrivals, F.col("ingest_seq")).withColumn(
        "day", local_day(F.col("ts"), offset))
    obs_table.write_rejects(upsert.arrival_rejects(arrivals), f"{root}/rejects", batch)
    obs_table.merge_into(spark, f"{root}/observations", versions, f"{root}/_staging")
    return f"{root}/observations"


def daily_table_write(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store all reading arrivals as the day-partitioned observation table."""
    root = _root(spark, root, "daily_table_write")
    path = store_arrivals(spark, read_table(spark, folder, "reading_arrivals"), root)
    return obs_table.read_observations(spark, path).select(*OBSERVATION_OUT)


def ingest_payload_rows(spark: SparkSession, payloads: DataFrame, root: str,
                        offset: str = DEFAULT_OFFSET, batch: str = "all", day: _dt.date | None = None) -> list:
    """Parse landed responses, quarantine bad ones, upsert readings; returns touched days.

    With ``day``, only the readings of that local day are stored, whatever
    days the responses were requested for.  Parsing is most of the work, so
    the readings are staged once for the steps that need them.

    Responses set apart go to ``root/quarantine`` and readings without a time
    or series to ``root/rejects``, both under ``batch``.
    """
    parsed = waterml.parse_payloads(payloads)
    obs_table.write_rejects(waterml.quarantine(parsed), f"{root}/quarantine", batch)
    obs = waterml.observations(parsed).dropDuplicates(["request_id", "attempt", "seriesid", "ts", "arrival"])
    versions = (obs.select("ts", "seriesid", "familyid", "paramcd", "value", "validated", "imported",
                           "updated", F.col("arrival").alias("first_key"), F.col("arrival").alias("last_key"))
                .withColumn("day", local_day(F.col("ts"), offset)))
    staged = f"{root}/_staging/parsed-{uuid.uuid4().hex[:12]}"
    versions.write.parquet(staged)
    versions = spark.read.schema(versions.schema).parquet(staged)
    keyed = F.col("ts").isNotNull() & F.col("seriesid").isNotNull()
    obs_table.write_rejects(versions.where(~keyed), f"{root}/rejects", batch)
    if day is not None:
        versions = versions.where(F.col("day") == F.lit(day))
    return obs_table.merge_into(spark, f"{root}/observations", versions.where(keyed), f"{root}/_staging")


def ingest_payloads(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Upsert the readings of all landed responses into the observation table."""
    root = _root(spark, root, "ingest_payloads")
    days = ingest_payload_rows(spark, read_table(spark, folder, "waterml_payloads"), root)
    out = obs_table.read_observations(spark, f"{root}/observations").select(*OBSERVATION_OUT)
    return out.where(F.col("day").isin(days)) if days else out.limit(0)


# ------------------------------------------------------------- publication

def publish_cube(spark: SparkSession, observations: DataFrame, meta: DataFrame, sensors: DataFrame,
                 attrs: DataFrame, root: str, files: bool = True, levels=None, days: Column | None = None,
                 revised_only: bool = False) -> dict:
    """Build each day's cube from stored readings and publish every non-empty subset.

    Writes ``root/time_axis`` (by day), ``root/subset_rows`` (the sparse
    subset rows, staged once so later steps neither recompute the cube nor
    list the partitioned table), ``root/subsets`` (partitioned by level,
    day, member), with ``files`` one file per subset under ``root/files``,
    and ``root/manifest``, the list of all published cubes.  Days published
    to ``root`` before stay, except for those published again.

    ``days`` is the condition on ``day`` by which ``observations`` were chosen.
    Cubes published earlier for such days that have no data any more are
    emptied and leave the manifest.  With ``revised_only``, cubes that equal
    the published ones are not written again.  ``root/changes`` tells for each
    cube what became of it.  Returns the paths.
    """
    cr = cube.cube_readings(observations.select("ts", "seriesid", "familyid", "paramcd", "value",
                                                "validated"))
    publication.stage_subset_rows(cube.time_axis(cr), f"{root}/_staging/time_axis")
    axis = publication.read_subset_rows(spark, f"{root}/_staging/time_axis")
    sparse = cube.grid_cells(cr, axis)
    desc = cube.sensor_descriptions(sparse.select(*cube.SERIES_KEY), sensors)
    membership = subsets.subset_membership(meta)
    before = publication.read_index(spark, f"{root}/manifest")
    if levels is not None:
        membership = membership.where(F.col("level").isin(list(levels)))
        before = before.where(F.col("level").isin(list(levels)))
    if days is not None:
        before = before.where(days)
    fams = subsets.subset_families(membership, cube.day_families(cr))
    rows = (fams.join(sparse, ["day", "familyid"]).join(desc, cube.SERIES_KEY, "left")
            .select("level", "member", "day", "familyid", "paramcd", "layer_idx", "cells",
                    "description"))
    publication.stage_subset_rows(rows, f"{root}/subset_rows")
    staged = publication.read_subset_rows(spark, f"{root}/subset_rows")
    publication.stage_subset_rows(subsets.cube_changes(before, subsets.cube_digests(staged, axis)), f"{root}/changes")
    changes = publication.read_subset_rows(spark, f"{root}/changes")
    emptied = changes.where("change = 'removed'")
    if revised_only:
        revised = changes.where("change IN ('new', 'changed')")
        same = F.col("r.member").eqNullSafe(F.col("c.member"))
        staged = staged.alias("r").join(revised.alias("c"), (F.col("r.level") == F.col("c.level"))
                                        & (F.col("r.day") == F.col("c.day")) & same, "left_semi")
        axis = axis.join(revised.select("day").distinct(), "day", "left_semi")
    publication.write_axis(axis, f"{root}/time_axis")
    publication.write_subsets(staged, cube.axis_lengths(axis), f"{root}/subsets")
    publication.clear_subsets(emptied, f"{root}/subsets")
    manifest = changes.withColumn("path", F.lit(None).cast("string"))
    if files:
        variables = cube.cube_variables(cr)
        attr_json = publication.attributes_json(attributes.variable_attributes(variables, attrs))
        written = publication.export_files(staged, meta, cube.axis_arrays(axis), attr_json, f"{root}/files", emptied)
        publication.stage_subset_rows(written, f"{root}/_staging/written")
        path = output_path(F.lit(f"{root}/files"), F.col("level"), F.col("member"), F.col("day"))
        manifest = changes.withColumn("path", path)
    publication.write_manifest(manifest.drop("change"), f"{root}/manifest")
    return {"subsets": f"{root}/subsets", "subset_rows": f"{root}/subset_rows",
            "time_axis": f"{root}/time_axis", "changes": f"{root}/changes", "manifest": f"{root}/manifest"}


def _dims(spark: SparkSession, folder: str):
    assets = read_table(spark, folder, "site_assets")
    return (site_metadata(assets, read_table(spark, folder, "active_sites")), sensor_metadata(assets),
            read_table(spark, folder, "variable_attributes"))


def _stored(spark: SparkSession, folder: str, root: str, arrivals: DataFrame | None = None) -> DataFrame:
    arrivals = read_table(spark, folder, "reading_arrivals") if arrivals is None else arrivals
    return obs_table.read_observations(spark, store_arrivals(spark, arrivals, root))


def subset_publish(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish every day's cube per non-empty subset; return the published rows.

    The rows returned are those written to the partitioned table, built
    from the staged sparse rows rather than by listing every
    ``level/day/member`` folder of the table.
    """
    root = _root(spark, root, "subset_publish")
    meta, sensors, attrs = _dims(spark, folder)
    out = publish_cube(spark, _stored(spark, folder, root), meta, sensors, attrs, root, files=False)
    lengths = cube.axis_lengths(publication.read_axis(spark, out["time_axis"]))
    return publication.published_rows(publication.read_subset_rows(spark, out["subset_rows"]), lengths)


def subset_file_export(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish every day's cube and export one file per subset; return the manifest."""
    root = _root(spark, root, "subset_file_export")
    meta, sensors, attrs = _dims(spark, folder)
    out = publish_cube(spark, _stored(spark, folder, root), meta, sensors, attrs, root)
    return publication.read_manifest(spark, out["manifest"])


def cube_read_back(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the national cube of each day, then read it back to long rows."""
    root = _root(spark, root, "cube_read_back")
    meta, sensors, attrs = _dims(spark, folder)
    out = publish_cube(spark, _stored(spark, folder, root), meta, sensors, attrs, root,
                       files=False, levels=["national"])
    return read_back(spark, out["subsets"], out["time_axis"])


def read_back(spark: SparkSession, subsets_path: str, axis_path: str, level: str = "national") -> DataFrame:
    """Long rows ``(day, familyid, paramcd, time, value, validated)`` of one published level.

    Only cells holding a reading (non-null flag) are returned.
    """
    axis = publication.read_axis(spark, axis_path).select("day", "ts_idx", "time")
    return publication.read_level_cells(spark, subsets_path, level).join(axis, ["day", "ts_idx"]).select(
        "day", "familyid", "paramcd", "time", "value", "validated")


def publish_range(spark: SparkSession, folder: str, first: _dt.date | None = None,
                  last: _dt.date | None = None, root: str | None = None,
                  arrivals: DataFrame | None = None) -> DataFrame:
    """Store arrivals, then publish every day from ``first`` to ``last`` (default all)."""
    root = _root(spark, root, "publish_range")
    meta, sensors, attrs = _dims(spark, folder)
    days = F.lit(True)
    if first is not None:
        days &= F.col("day") >= F.lit(first)
    if last is not None:
        days &= F.col("day") <= F.lit(last)
    out = publish_cube(spark, _stored(spark, folder, root, arrivals).where(days), meta, sensors, attrs, root, days=days)
    return publication.read_manifest(spark, out["manifest"])


def publish_day(spark: SparkSession, folder: str, day: _dt.date = _dt.date(2031, 3, 30),
                root: str | None = None) -> DataFrame:
    """Daily job: ingest the day's landed responses, store them, publish the day."""
    root = _root(spark, root, "publish_day")
    return _ingest_and_publish(spark, folder, read_table(spark, folder, "waterml_payloads"), day, root)


def _ingest_and_publish(spark: SparkSession, folder: str, payloads: DataFrame, day: _dt.date, root: str) -> DataFrame:
    ingest_payload_rows(spark, payloads, root, batch=day.isoformat(), day=day)
    days = F.col("day") == F.lit(day)
    stored = obs_table.read_observations(spark, f"{root}/observations").where(days)
    meta, sensors, attrs = _dims(spark, folder)
    out = publish_cube(spark, stored, meta, sensors, attrs, root, days=days)
    return publication.read_manifest(spark, out["manifest"]).where(days)


def harvest_day(spark: SparkSession, folder: str, day: _dt.date, transport: fetch.Transport, root: str,
                base_url: str, n: int = 100, parallelism: int = 4, pause_s: float = 1.0) -> DataFrame:
    """Daily chain: plan the day's requests, fetch and land them, store the readings and publish every subset.

    Every attempt is landed in ``root/responses`` before anything is parsed.
    A run after a stop fetches only requests that have no usable response
    there.  Returns the day's manifest.
    """
    root = root.rstrip("/")
    landed = f"{root}/responses/{day.isoformat()}"
    plan = fetch.request_plan(site_batches(read_table(spark, folder, "active_sites"), n), day, day, base_url)
    requests = plan.select(F.col("batch").cast("long").alias("request_id"), "url", "site_count",
                           F.col("day").alias("start_date"), F.col("day").alias("end_date"))
    if obs_table.exists(spark, landed):
        usable = spark.read.parquet(landed).where("http_status = 200 AND body IS NOT NULL").select("url").distinct()
        requests = requests.join(usable, "url", "left_anti")
    answers = fetch.fetch_with_retry(requests, transport, pause_s=pause_s, parallelism=parallelism)
    (answers.join(requests.drop("url"), "request_id").write.mode("append").parquet(landed))
    return _ingest_and_publish(spark, folder, spark.read.parquet(landed), day, root)


def republish_revised(spark: SparkSession, folder: str,
                      published_at: _dt.datetime = _dt.datetime(2031, 3, 20, tzinfo=_dt.timezone.utc),
                      root: str | None = None, files: bool = False, levels=None) -> DataFrame:
    """Publish again only the cubes that readings since ``published_at`` change; return what changed.

    A ``root`` without any publication first gets that of ``published_at``.
    Cubes are compared by digests of their contents, so those that stay equal
    are neither read nor written.
    """
    root = _root(spark, root, "republish_revised")
    meta, sensors, attrs = _dims(spark, folder)
    if not obs_table.exists(spark, f"{root}/manifest"):
        early = read_table(spark, folder, "reading_arrivals").where(F.col("imported") < F.lit(published_at))
        publish_cube(spark, _stored(spark, folder, root, early), meta, sensors, attrs, root, files, levels)
    out = publish_cube(spark, _stored(spark, folder, root), meta, sensors, attrs, root, files, levels,
                       revised_only=True)
    return spark.read.parquet(out["changes"]).where("change <> 'unchanged'").drop("digest")


def trial_run(spark: SparkSession, folder: str, day: _dt.date = _dt.date(2031, 3, 15),
              n: int = 10, seed: str = "100", root: str | None = None) -> DataFrame:
    """Publish one day for a reproducible sample of sites, apart from production output."""
    root = _root(spark, root, "trial_run")
    sample = seeded_sample(read_table(spark, folder, "active_sites"), "site_no", n, seed)
    arrivals = read_table(spark, folder, "reading_arrivals")
    picked = arrivals.join(sample.select("site_no"), site_of_family(arrivals["familyid"]) == F.col("site_no"),
                           "left_semi")
    return publish_range(spark, folder, day, day, f"{root}/trial", picked)


# -------------------------------------------------------------- dimensions

DIMENSION_TABLES = ["active_sites", "site_assets", "param_codes", "site_metadata", "sensor_metadata"]


def build_dimensions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build or rebuild the five dimension tables from raw listings and the dictionary.

    Failed or empty listing payloads are skipped and reported in
    ``root/skipped_payloads``.  Each table is overwritten as a whole.
    """
    root = _root(spark, root, "build_dimensions")
    payloads = read_table(spark, folder, "rdb_payloads")
    sites = rdb_site_scan(spark, folder).drop("request_id").distinct()
    assets = rdb_asset_scan(spark, folder).drop("request_id").distinct()
    tables = {"active_sites": sites, "site_assets": assets, "param_codes": param_codes_load(spark, folder)}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    stored_sites = spark.read.parquet(f"{root}/active_sites")
    stored_assets = spark.read.parquet(f"{root}/site_assets")
    site_metadata(stored_assets, stored_sites).write.mode("overwrite").parquet(f"{root}/site_metadata")
    sensor_metadata(stored_assets).write.mode("overwrite").parquet(f"{root}/sensor_metadata")
    with_rows = (rdb.data_lines(payloads, "sites").unionByName(rdb.data_lines(payloads, "assets"))
                 .select("request_id").distinct())
    parsed = (payloads.join(with_rows, "request_id", "left_anti")
              .select("request_id", "kind", "http_status",
                      F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), "failed")
                      .when(F.col("body").isNull(), "no_body").otherwise("no_rows").alias("reason")))
    parsed.write.mode("overwrite").parquet(f"{root}/skipped_payloads")
    counts = [spark.read.parquet(f"{root}/{t}").select(F.lit(t).alias("table_name"),
                                                        F.count("*").alias("row_count")).groupBy("table_name")
              .agg(F.sum("row_count").cast("long").alias("row_count")) for t in DIMENSION_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh_dimensions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Refresh the stored inventory and catalog from a new harvest; return the sensors of the new catalog.

    Stored rows are replaced only where a request was answered: per area for
    the inventory, per site for the catalog.  Writes both tables, the site and
    sensor metadata made from them, and ``root/failed_requests``.
    """
    root = _root(spark, root, "refresh_dimensions")
    payloads = read_table(spark, folder, "rdb_payloads")
    usable = F.coalesce((F.col("http_status") == 200) & F.col("body").isNotNull(), F.lit(False))
    answered = payloads.where(usable)
    areas = answered.where("kind = 'sites'").select(F.col("area_cd").alias("state_cd"))
    asked = answered.where("kind = 'assets'").select(F.explode(F.split(url_param(F.col("url"), "sites"), ",")).alias("site_no"))
    refreshed_rows(read_table(spark, folder, "active_sites"), rdb_site_scan(spark, folder), areas,
                   "state_cd").write.mode("overwrite").parquet(f"{root}/active_sites")
    refreshed_rows(read_table(spark, folder, "site_assets"), rdb_asset_scan(spark, folder), asked,
                   "site_no").write.mode("overwrite").parquet(f"{root}/site_assets")
    sites, assets = (spark.read.parquet(f"{root}/{name}") for name in ("active_sites", "site_assets"))
    site_metadata(assets, sites).write.mode("overwrite").parquet(f"{root}/site_metadata")
    sensor_metadata(assets.drop("kept").distinct()).write.mode("overwrite").parquet(f"{root}/sensor_metadata")
    (payloads.where(~usable).select("request_id", "kind", "url", "http_status")
     .write.mode("overwrite").parquet(f"{root}/failed_requests"))
    return refreshed_sensors(assets, sites)


def parameter_frequency_report(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Sensors per known parameter code, saved as a CSV report and returned."""
    root = _root(spark, root, "parameter_frequency")
    report = parameter_frequency(read_table(spark, folder, "site_assets"), param_codes_load(spark, folder))
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{root}/parameter_frequency")
    return spark.read.schema(
        "parm_cd string, freq long, parameter_group_nm string, parameter_nm string, casrn string, "
        "srsname string, parameter_units string").option("header", True).csv(f"{root}/parameter_frequency")


# ------------------------------------------------------------------ tables

STORED_TABLES = ["active_sites", "site_assets", "param_codes", "reading_arrivals", "variable_attributes",
                 "areas", "waterml_payloads", "rdb_payloads"]

DEFAULT_TABLE_QUERY = """
SELECT r.paramcd, p.parameter_nm, count(*) AS arrivals, count(DISTINCT r.seriesid) AS series
FROM reading_arrivals r LEFT JOIN param_codes p ON p.parameter_cd = r.paramcd
GROUP BY r.paramcd, p.parameter_nm"""


def table_query(spark: SparkSession, folder: str, query: str = DEFAULT_TABLE_QUERY,
                args: dict | None = None) -> DataFrame:
    """Run caller SQL over the stored tables, registered as views under their names.

    Named parameter markers (``:name``) are bound from ``args``.
    """
    from rivergrid.sources.tables import TableFolder
    TableFolder(spark, folder).register_views(STORED_TABLES)
    return spark.sql(query, args=args) if args else spark.sql(query)


TABLE_QUERY_SQL = DEFAULT_TABLE_QUERY


# ------------------------------------------------------------- incremental

def incremental_sync(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep the observation table current from arrivals read as a stream."""
    from rivergrid.sources.tables import table_path
    from rivergrid.streaming.sync import sync_until_caught_up
    root = _root(spark, root, "incremental_sync")
    path = sync_until_caught_up(spark, table_path(folder, "reading_arrivals"), root)
    return obs_table.read_observations(spark, path).select(*OBSERVATION_OUT)


DAILY_TABLE_WRITE_SQL = with_ctes(UPSERTED_CTE, body="""
SELECT *, CAST(timezone('UTC', ts) - INTERVAL 6 HOUR AS DATE) AS day FROM upserted""")

CUBE_READ_BACK_SQL = with_ctes(READINGS_CTE, SITE_METADATA_CTE, body="""
SELECT day, familyid, paramcd, time, value, validated FROM padded
WHERE validated IS NOT NULL AND familyid IN (SELECT familyid FROM site_meta)""")
