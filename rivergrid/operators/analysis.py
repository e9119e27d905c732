"""What the readings say about the rivers: regular series, rating curves, high and low water, spikes.

All of these take current readings (one row per ``(ts, seriesid)``).  None
puts the whole history of a sensor into one task: readings are first folded
per hour, day or instant, or cut into blocks of consecutive readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivergrid.functions.quality import is_finite
from rivergrid.settings import FLOW, STAGE

_HOUR_US = 3_600_000_000


def hourly_series(readings: DataFrame, params=(FLOW, STAGE), longest_gap_s: int = 7_200) -> DataFrame:
    """Every sensor's value on each full hour, on the straight line between the readings around it.

    Hours whose neighbouring readings lie more than ``longest_gap_s`` apart
    get no row, and nothing is extended past a series' ends.  Only the first
    and last reading of each hour can be such a neighbour, so readings shrink
    to one row per series and hour before they are put in order.
    """
    hour = F.expr(f"unix_micros(ts) - pmod(unix_micros(ts), {_HOUR_US})")
    reading = F.struct(F.unix_micros("ts").alias("at"), "familyid", "paramcd", "value", "validated")
    hours = (readings.where(F.col("paramcd").isin(list(params)) & is_finite(F.col("value")))
             .groupBy("seriesid", hour.alias("hour"))
             .agg(F.min_by(reading, "ts").alias("first"), F.max_by(reading, "ts").alias("before")))
    pairs = hours.withColumn("after", F.lead("first").over(Window.partitionBy("seriesid").orderBy("hour")))
    on_the_hour = pairs.select(
        F.when(F.col("first.at") == F.col("hour"), F.struct(
            F.col("hour").alias("at"), F.col("first").alias("before"), F.col("first").alias("after"))).alias("exact"),
        "seriesid", "hour", "before", "after")
    bridged = (F.col("after.at") - F.col("before.at")) <= longest_gap_s * 1_000_000
    last = F.expr(f"after.at - 1 - pmod(after.at - 1, {_HOUR_US})")  # the last full hour before the next reading
    between = F.when(bridged & (last > F.col("hour")), F.sequence(F.col("hour") + _HOUR_US, last, F.lit(_HOUR_US)))
    points = F.concat(
        F.when(F.col("exact").isNotNull(), F.array("exact")).otherwise(F.array()),
        F.transform(F.coalesce(between, F.array().cast("array<bigint>")),
                    lambda at: F.struct(at.alias("at"), F.col("before").alias("before"), F.col("after").alias("after"))))
    rows = on_the_hour.select("seriesid", F.inline(points))
    span = F.col("after.at") - F.col("before.at")
    share = F.when(span == 0, F.lit(0.0)).otherwise((F.col("at") - F.col("before.at")) / span)
    return rows.select(
        F.timestamp_micros("at").alias("ts"), "seriesid", "before.familyid", "before.paramcd",
        (F.col("before.value") * (1 - share) + F.col("after.value") * share).alias("value"),
        F.least("before.validated", "after.validated").alias("validated"), (span == 0).alias("measured"))


def rating_curves(readings: DataFrame) -> DataFrame:
    """Flow as a power of stage, fitted to the simultaneous readings of each pair of sensors at a site.

    The fit is linear in the logarithms.  Pairs are found by grouping on site
    and instant, where a group holds no more than the site's sensors, and the
    sums of the fit combine before they are shuffled.
    """
    site = F.substring_index("seriesid", ":", 2)
    usable = F.col("paramcd").isin(FLOW, STAGE) & is_finite(F.col("value")) & (F.col("value") > 0)
    sensor = F.struct(F.col("seriesid").alias("series"), "value")
    moments = (readings.where(usable).groupBy(site.alias("site"), "ts")
               .agg(F.collect_list(F.when(F.col("paramcd") == FLOW, sensor)).alias("flows"),
                    F.collect_list(F.when(F.col("paramcd") == STAGE, sensor)).alias("stages"))
               .where((F.size("flows") > 0) & (F.size("stages") > 0)))
    pairs = (moments.select("stages", F.explode("flows").alias("flow")).select("flow", F.explode("stages").alias("stage"))
             .select(F.col("flow.series").alias("flow_series"), F.col("stage.series").alias("stage_series"),
                     F.col("flow.value").alias("flow"), F.col("stage.value").alias("stage")))
    y, x = F.ln("flow"), F.ln("stage")
    fits = pairs.groupBy("flow_series", "stage_series").agg(
        F.count(F.lit(1)).alias("pairs"), F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("exponent"), F.regr_r2(y, x).alias("r2"), F.min("stage").alias("min_stage"),
        F.max("stage").alias("max_stage"), (F.min("flow") < F.max("flow")).alias("_varies"))
    return fits.where((F.col("pairs") >= 3) & F.col("_varies") & (F.col("min_stage") < F.col("max_stage"))).drop("_varies")


def peak_percentiles(peaks: DataFrame) -> DataFrame:
    """Each family's daily ``peak`` ranked among its own days, as ``100 * rank / (days + 1)``.

    Equal peaks share the mean of their ranks.  A family has one row per day.
    """
    own = Window.partitionBy("familyid")
    lowest = F.rank().over(own.orderBy("peak"))
    equal = F.count(F.lit(1)).over(Window.partitionBy("familyid", "peak"))
    return (peaks.select("day", "familyid", (lowest + (equal - 1) / 2).alias("rank"), F.count(F.lit(1)).over(own).alias("n"))
            .select("day", "familyid", (100 * F.col("rank") / (F.col("n") + 1)).alias("percentile")))


def basin_conditions(peaks: DataFrame, membership: DataFrame) -> DataFrame:
    """Per day and subset: gauges with a peak, those in high and in low water, and the median percentile."""
    p = F.col("percentile")
    return (peak_percentiles(peaks).join(membership, "familyid").groupBy("level", "member", "day")
            .agg(F.count(F.lit(1)).alias("gauges"), F.count_if(p > 90).alias("high"), F.count_if(p < 10).alias("low"),
                 F.median(p).alias("median_percentile")))


def series_blocks(readings: DataFrame, reach: int, size: int = 50_000) -> DataFrame:
    """Readings in blocks of ``size`` consecutive ones of their series, with ``reach`` more at either end.

    Adds ``block`` and ``own``, which is false for the copies at the ends.
    Readings are numbered within their day, after those of earlier days, so
    a sensor that holds much of the table is still spread over tasks.
    ``readings`` are read twice and have a ``day`` that rises with ``ts``.
    """
    days = readings.groupBy("seriesid", "day").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("seriesid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.select("seriesid", "day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("seriesid", "day").orderBy("ts"))
    numbered = readings.withColumn("_i", place).join(starts, ["seriesid", "day"]).withColumn(
        "_i", F.col("_i") + F.col("_start"))

    def block(i: Column) -> Column:
        return F.floor(i / size)

    around = F.array_distinct(F.array(block(F.col("_i") - reach), block(F.col("_i")), block(F.col("_i") + reach)))
    return (numbered.withColumn("block", F.explode(around)).withColumn("own", F.col("block") == block(F.col("_i")))
            .drop("_i", "_start"))


def _median(values: Column) -> Column:
    """Median of a short array; the mean of the middle two if their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def suspect_readings(readings: DataFrame, reach: int = 3, limit: float = 3.0, block: int = 50_000) -> DataFrame:
    """Readings that stand out from the ``reach`` readings before and after them in their series.

    A reading is suspect if it lies more than ``limit`` spreads from the
    median of its window; the spread is the scaled median distance from it.
    """
    near = Window.partitionBy("seriesid", "block").orderBy("ts").rowsBetween(-reach, reach)
    blocks = series_blocks(readings.where(is_finite(F.col("value"))), reach, block)
    medians = (blocks.withColumn("near", F.collect_list("value").over(near)).where("own")
               .withColumn("median", _median(F.col("near"))))
    # 1.4826 makes the median distance an estimate of the standard deviation
    spread = 1.4826 * _median(F.transform("near", lambda v: F.abs(v - F.col("median"))))
    return (medians.withColumn("spread", spread).where(F.abs(F.col("value") - F.col("median")) > limit * F.col("spread"))
            .select("ts", "seriesid", "paramcd", "value", "validated", "median", "spread"))
