"""Constants of the gauge network model and helpers for job folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# The source's no-data value; published unchanged, masked only for audits.
SENTINEL = -999999.0

# Statistic code of instantaneous values, the middle token of every id.
STAT_CD = "00011"

# The network's fixed local clock, without daylight saving.
DEFAULT_OFFSET = "-06:00"

# Parameter codes of discharge and gage height, which are harvested by default.
FLOW = "00060"
STAGE = "00065"
DEFAULT_PARAMS = (FLOW, STAGE)

# Hydrologic region groups keyed by the two-digit watershed prefix:
# prefix -> (region number, region name).
HYDRO_REGIONS = {
    "01": ("01", "New England"),
    "02": ("02", "Mid-Atlantic"),
    "03": ("03", "South Atlantic-Gulf"),
    "04": ("04", "Great Lake"),
    "05": ("08", "Mississippi"),
    "06": ("08", "Mississippi"),
    "07": ("08", "Mississippi"),
    "08": ("08", "Mississippi"),
    "10": ("08", "Mississippi"),
    "11": ("08", "Mississippi"),
    "09": ("09", "Souris-Red-Rainy"),
    "12": ("12", "Texas-Gulf"),
    "13": ("13", "Rio Grande"),
    "14": ("15", "Colorado"),
    "15": ("15", "Colorado"),
    "16": ("16", "Great Basin"),
    "17": ("17", "Pacific Northwest"),
    "18": ("18", "California"),
}

# Subset levels published each day, in publication order.
SUBSET_LEVELS = ("national", "huc_l1", "huc_l2", "huc_l3", "huc_l4", "nfie_hydro")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared scratch folder for one job run."""
    return f"{shared_dir(spark)}/rivergrid/{name}-{uuid.uuid4().hex[:12]}"


def ship_package_with_tasks() -> None:
    """Pickle this package's functions by value inside Python tasks.

    Grouped-map and map-in-pandas tasks then run on executors where the
    package is not installed; nothing needs to be copied to the cluster.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["rivergrid"])
