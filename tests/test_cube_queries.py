"""Cube queries against their reference SQL on the small and the dirty tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivergrid.operators import cube as operators
from rivergrid.plans import cube, readings
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (readings.upsert_observations, readings.UPSERT_OBSERVATIONS_SQL),
    (readings.arrival_rejects, readings.ARRIVAL_REJECTS_SQL),
    (readings.masked_readings, readings.MASKED_READINGS_SQL),
    (readings.offset_shift, readings.OFFSET_SHIFT_SQL),
    (readings.day_window, readings.DAY_WINDOW_SQL),
    (readings.validated_flags, readings.VALIDATED_FLAG_SQL),
    (cube.time_axis, cube.TIME_AXIS_SQL),
    (cube.time_coverage, cube.TIME_COVERAGE_SQL),
    (cube.axis_iso, cube.EPOCH_TO_ISO_SQL),
    (cube.cube_variables, cube.CUBE_VARIABLES_SQL),
    (cube.padded_readings, cube.PADDED_READINGS_SQL),
    (cube.padded_region_readings, cube.PADDED_REGION_READINGS_SQL),
    (cube.value_matrix, cube.VALUE_MATRIX_SQL),
    (cube.validated_matrix, cube.VALIDATED_MATRIX_SQL),
    (cube.sensor_descriptions, cube.SENSOR_DESCRIPTIONS_SQL),
    (cube.families_with_data, cube.FAMILIES_WITH_DATA_SQL),
    (cube.audit_sample, cube.AUDIT_SAMPLE_SQL),
    (cube.day_completeness, cube.DAY_COMPLETENESS_SQL),
    (readings.revision_report, readings.REVISION_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    path = data_dir(folder)
    assert_same(query(spark, path), duck(path), sql)


def test_padded_readings_of_many_days(spark):
    # made-up readings: two sensors, 130 days, the second one silent on every third day
    start = dt.date(2031, 1, 1)
    rows = [(start + dt.timedelta(days=d), f"f{s}", "p", 86_400 * d + 60 * s, float(d + s), s)
            for d in range(130) for s in (1, 2) if s == 1 or d % 3]
    cr = spark.createDataFrame(rows, "day date, familyid string, paramcd string, time long, value double, validated int")
    cr = cr.withColumn("ts", F.timestamp_seconds("time"))
    axis = operators.time_axis(cr)
    got = {(r.day, r.familyid, r.time): (r.value, r.validated)
           for r in operators.padded_readings(operators.grid_cells(cr, axis), axis).collect()}
    known = {(day, family, time): (value, ok) for day, family, _, time, value, ok in rows}
    grid = {(a[0], b[1], a[3]) for a in rows for b in rows if a[0] == b[0]}
    assert got == {cell: known.get(cell, (None, None)) for cell in grid}


def test_padded_readings_make_no_object_for_each_cell(spark):
    cr = spark.createDataFrame([(dt.date(2031, 1, 1), "f", "p", 60, 1.0, 1)],  # made up
                               "day date, familyid string, paramcd string, time long, value double, validated int")
    cr = cr.withColumn("ts", F.timestamp_seconds("time"))
    axis = operators.time_axis(cr)
    padded = operators.padded_readings(operators.grid_cells(cr, axis), axis)
    assert "arrays_zip" not in padded._jdf.queryExecution().optimizedPlan().toString()


def test_series_without_readings_share_one_empty_array_per_day(spark):
    sparse = spark.sql("SELECT DATE'2031-03-01' AS day, id, IF(id = 1, array(named_struct('ts_idx', 2, 'value', 5.0D, 'validated', 1)), NULL)"
                       " AS cells FROM range(3)")
    dense = operators.densify(sparse, spark.sql("SELECT DATE'2031-03-01' AS day, 3 AS times"))
    assert {r.id: (r["values"], r["flags"]) for r in dense.collect()} == {
        0: ([None] * 3, [None] * 3), 1: ([None, 5.0, None], [None, 1, None]), 2: ([None] * 3, [None] * 3)}
    assert {"_values", "_flags"} <= set(operators.empty_arrays(spark.sql("SELECT DATE'2031-03-01' AS day, 3 AS times")).columns)
