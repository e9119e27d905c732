"""The daily sensor-by-time cube.

A day's cube has one time axis: every instant (epoch second) observed that
day by any sensor, in order, with nothing resampled.  Each family and
parameter of the day gets one array of values and one of approval flags,
aligned to that axis.

Plan shape, chosen for scale:

* readings are tagged with ``day`` and ``time`` in one narrow projection;
* the axis is the distinct ``(day, time)`` pairs (partially aggregated
  before the shuffle) numbered by a window per day -- at most 86,401 rows
  per day whatever the data volume;
* each reading finds its axis position by an equi-join on ``(day, time)``;
* readings are grouped once by ``(day, familyid, paramcd)``; a group holds at
  most one entry per axis position, so it is bounded by the axis length and
  never by the volume of a hot sensor;
* sparse entries become dense arrays with linear array functions
  (``transform``/``flatten``/``array_repeat``), never a pivot on time;
  every shuffle moves sparse cells, and dense arrays are built only after
  the last one, where they are written or returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivergrid.functions.naming import variable_name
from rivergrid.functions.quality import is_real
from rivergrid.functions.times import epoch_seconds, local_day
from rivergrid.operators.dimensions import SITE_METADATA_COLUMNS
from rivergrid.settings import DEFAULT_OFFSET

SERIES_KEY = ["day", "familyid", "paramcd"]


def cube_readings(readings: DataFrame, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Upserted readings with their local ``day`` and rounded epoch ``time``."""
    return readings.select("ts", "seriesid", "familyid", "paramcd", "value", "validated",
                           local_day(F.col("ts"), offset).alias("day"),
                           epoch_seconds(F.col("ts")).alias("time"))


def time_axis(cr: DataFrame) -> DataFrame:
    """``(day, ts_idx, time)``: each day's distinct instants, numbered from 1."""
    pairs = cr.select("day", "time").distinct()
    w = Window.partitionBy("day").orderBy("time")
    return pairs.select("day", F.row_number().over(w).cast("int").alias("ts_idx"), "time")


def axis_lengths(axis: DataFrame) -> DataFrame:
    """``(day, times)``: the axis length of every day."""
    return axis.groupBy("day").agg(F.count("*").cast("int").alias("times"))


def axis_arrays(axis: DataFrame) -> DataFrame:
    """``(day, times, axis)``: each day's axis as one ordered array."""
    entries = F.array_sort(F.collect_list(F.struct("ts_idx", "time")))
    return (axis.groupBy("day").agg(entries.alias("e"))
            .select("day", F.size("e").cast("int").alias("times"),
                    F.transform("e", lambda x: x["time"]).alias("axis")))


def time_coverage(axis: DataFrame) -> DataFrame:
    """First and last axis time and the axis length of every day."""
    return axis.groupBy("day").agg(F.min("time").alias("first_time"),
                                   F.max("time").alias("last_time"),
                                   F.count("*").cast("int").alias("times"))


def day_families(cr: DataFrame) -> DataFrame:
    return cr.select("day", "familyid").distinct()


def day_params(cr: DataFrame) -> DataFrame:
    return cr.select("day", "paramcd").distinct()


def cube_grid(cr: DataFrame) -> DataFrame:
    """``(day, familyid, paramcd)`` for every family and parameter of each day.

    Parameters per day are bounded by the parameter dictionary, so that
    side of the join on ``day`` stays small and is broadcast at run time.
    """
    return day_families(cr).join(day_params(cr), "day")


def series_cells(cr: DataFrame, axis: DataFrame) -> DataFrame:
    """One sorted array of ``(ts_idx, ts, value, validated)`` per day and series.

    When two readings of a series round to the same second, the later
    ``ts`` wins; this is resolved inside the bounded array, so no extra
    shuffle is needed.
    """
    placed = cr.join(axis, ["day", "time"])
    grouped = placed.groupBy(*SERIES_KEY).agg(
        F.array_sort(F.collect_list(F.struct("ts_idx", "ts", "value", "validated"))).alias("c"))
    last_per_idx = F.filter(
        "c", lambda x, i: (i == F.size("c") - 1) | (F.col("c")[i + 1]["ts_idx"] != x["ts_idx"]))
    return grouped.select(*SERIES_KEY, last_per_idx.alias("cells"))


def dense_array(cells: Column, n: Column, field: str, dtype: str) -> Column:
    """Scatter sorted sparse entries into an array of length ``n`` in linear time.

    No ``cells`` (a series without readings that day) give ``n`` nulls.
    """
    none = F.lit(None).cast(dtype)

    def piece(x, i):
        prev = F.when(i == 0, F.lit(0)).otherwise(cells[i - 1]["ts_idx"])
        return F.concat(F.array_repeat(none, x["ts_idx"] - prev - 1), F.array(x[field].cast(dtype)))

    last = F.coalesce(F.try_element_at(cells, F.lit(-1))["ts_idx"], F.lit(0))
    dense = F.concat(F.flatten(F.transform(cells, piece)), F.array_repeat(none, n - last))
    return F.when(cells.isNull(), F.array_repeat(none, n)).otherwise(dense)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's ``spark.sql.shuffle.partitions`` (sized for the cluster)."""
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return max(1, df.sparkSession.sparkContext.defaultParallelism)


def spread(df: DataFrame, *keys) -> DataFrame:
    """Hash-partition sparse rows on ``keys`` into the session's shuffle partition count.

    Used right before rows are expanded to dense arrays.  Adaptive execution
    would coalesce a small sparse shuffle into a few tasks and leave the
    expansion, many times larger than its input, to those few; an explicit
    count is kept as it is.
    """
    return df.repartition(shuffle_partitions(df), *keys)


def grid_cells(cr: DataFrame, axis: DataFrame) -> DataFrame:
    """Sparse ``cells`` of every series of the daily grid; null where a series has no reading.

    Everything up to here is sparse: no shuffle ever moves a dense array.
    """
    return cube_grid(cr).join(series_cells(cr, axis), SERIES_KEY, "left")


# Fields of the sparse cells, their types and the dense columns made from them.
DENSE = [("value", "double", "values"), ("validated", "int", "flags")]


def empty_arrays(lengths: DataFrame) -> DataFrame:
    """Each day's ``times`` with arrays of so many nulls, ``_values`` and ``_flags``."""
    return lengths.select("day", "times", *[
        F.array_repeat(F.lit(None).cast(dtype), F.col("times")).alias(f"_{name}") for _, dtype, name in DENSE])


def densify(sparse: DataFrame, lengths: DataFrame) -> DataFrame:
    """Replace sparse ``cells`` by dense ``values`` and ``flags`` with the day's ``times``.

    ``lengths`` (``axis_lengths``) has one row per day, so it is broadcast
    and the dense arrays are built in the tasks that already hold the
    sparse rows, after the last shuffle.  Most series of a wide grid have no
    reading; they share one array of nulls per day instead of building their own.
    """
    cols = [c for c in sparse.columns if c != "cells"]
    j = sparse.join(F.broadcast(empty_arrays(lengths)), "day")
    return j.select(*cols, "times", *[
        F.when(F.col("cells").isNull(), F.col(f"_{name}")).otherwise(
            dense_array(F.col("cells"), F.col("times"), field, dtype)).alias(name) for field, dtype, name in DENSE])


def cube_matrix(cr: DataFrame, axis: DataFrame | None = None) -> DataFrame:
    """``(day, familyid, paramcd, times, values, flags)`` for the full daily grid.

    A family and parameter with no reading that day gets arrays of nulls as
    long as the axis.
    """
    axis = time_axis(cr) if axis is None else axis
    return densify(spread(grid_cells(cr, axis), *SERIES_KEY), axis_lengths(axis))


# Parts into which a day's series are dealt before they are expanded.
DAY_PARTS = 16


def with_axis_arrays(df: DataFrame, axis: DataFrame) -> DataFrame:
    """Attach each day's ``times`` and ``axis`` array to the sparse rows of that day.

    The join is on the day and a part of its series, so that one day's rows
    are expanded by several tasks.  Each part gets a copy of the day's axis,
    which has at most one entry per second.
    """
    n = shuffle_partitions(df)
    part = F.pmod(F.xxhash64("familyid", "paramcd"), F.lit(DAY_PARTS)).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.lit(DAY_PARTS - 1)))
    rows = df.withColumn("_part", part).repartition(n, "day", "_part")
    axes = axis_arrays(axis).withColumn("_part", parts).repartition(n, "day", "_part")
    return rows.join(axes, ["day", "_part"]).drop("_part")


def padded_readings(sparse: DataFrame, axis: DataFrame, carry=()) -> DataFrame:
    """The dense grid as long rows: one per day, family, parameter and axis time.

    ``sparse`` holds the grid's sparse ``cells`` (``grid_cells``).  The dense
    rows are generated by exploding the day's axis next to each series, in
    the task that holds the series; they are never shuffled.  Most series of a
    wide grid have no reading, so no arrays are built for those.  Columns
    named in ``carry`` are passed through unchanged.
    """
    j = with_axis_arrays(sparse, axis)
    arrays = [F.when(F.col("cells").isNotNull(), dense_array(F.col("cells"), F.col("times"), field, dtype)).alias(f"_{field}")
              for field, dtype in (("value", "double"), ("validated", "int"))]
    return (j.select(*carry, *SERIES_KEY, "axis", *arrays)
            .select(*carry, *SERIES_KEY, "_value", "_validated", F.posexplode("axis").alias("_at", "time"))
            .select(*carry, "day", "familyid", "paramcd", "time", F.get("_value", F.col("_at")).alias("value"),
                    F.get("_validated", F.col("_at")).alias("validated")))


def sensor_descriptions(grid: DataFrame, sensors: DataFrame) -> DataFrame:
    """The catalog's location text for every series of the daily grid."""
    desc = (sensors.where(F.col("familyid").isNotNull())
            .groupBy("familyid", "parm_cd").agg(F.min("loc_web_ds").alias("description"))
            .withColumnRenamed("parm_cd", "paramcd"))
    return grid.join(desc, ["familyid", "paramcd"], "left").select(*SERIES_KEY, "description")


def cube_variables(cr: DataFrame) -> DataFrame:
    """Variable names of each day's cube: time, site columns, three per parameter."""
    fixed = F.array(*[F.lit(c) for c in ["time"] + SITE_METADATA_COLUMNS])
    days = cr.select("day").distinct().select("day", F.explode(fixed).alias("variable"))
    per_param = day_params(cr).select(
        "day", F.explode(F.array(variable_name(F.col("paramcd"), "value"),
                                 variable_name(F.col("paramcd"), "validated"),
                                 variable_name(F.col("paramcd"), "description"))).alias("variable"))
    return days.unionByName(per_param)


def families_with_data(cr: DataFrame, site_meta: DataFrame) -> DataFrame:
    """Per day and parameter, published families with a real (non-missing) value."""
    real = cr.where(is_real(F.col("value"))).select("day", "paramcd", "familyid").distinct()
    return real.join(site_meta.select("familyid"), "familyid", "left_semi").select(
        "day", "paramcd", "familyid")


def day_completeness(cr: DataFrame, axis: DataFrame) -> DataFrame:
    """Per day and series: axis instants holding a reading, their share of the axis, first and last.

    A gauge that stopped reporting shows a low share and an early
    ``last_time``.  Readings that round to one second fill one instant.
    The axis lengths (one row per day) are broadcast.
    """
    filled = (cr.select(*SERIES_KEY, "time").distinct()
              .groupBy(*SERIES_KEY).agg(F.count("*").cast("int").alias("readings"),
                                        F.min("time").alias("first_time"),
                                        F.max("time").alias("last_time")))
    return (filled.join(F.broadcast(axis_lengths(axis)), "day")
            .select(*SERIES_KEY, "readings", "times",
                    (F.col("readings") / F.col("times")).alias("share"), "first_time", "last_time"))
