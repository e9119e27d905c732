"""The audit of published cubes and files, and the daily harvest, with readings made up for the tests."""

import datetime as dt
import shutil
import sys
from rivergrid.plans import jobs
from rivergrid.sources.tables import read_table
from tests.conftest import data_dir

SMALL = "sf0.001"
DAY, NEXT = dt.date(2031, 3, 29), dt.date(2031, 3, 30)
CELLS = "day date, familyid string, paramcd string, time long, value double, validated int"


def cells(spark, rows):
    return spark.createDataFrame([(DAY, f, "00060", t, v, q) for f, t, v, q in rows], CELLS)


def test_harvest_goes_on_after_a_stop(spark, tmp_path):
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    folder, root = data_dir(SMALL), str(tmp_path / "harvest")
    asset = read_table(spark, folder, "site_assets").where("parm_cd = '00060' AND dd_nu < 100000").first()
    body = f"""<timeSeriesResponse><timeSeries name="{asset.agency_cd}:{asset.site_no}:00060:00011"><values>
      <value qualifiers="A" dateTime="{DAY}T12:00:00-06:00">7.5</value>
      <value qualifiers="A" dateTime="{NEXT}T12:00:00-06:00">8.5</value>
      <method methodID="{asset.dd_nu}"/></values></timeSeries></timeSeriesResponse>"""

    def service(url):
        return (200, body) if f"startDT={DAY}" in url else (500, None)

    def harvest(transport, n=4):
        return jobs.harvest_day(spark, folder, DAY, transport, root, "http://service", n, pause_s=0.0).sort("path").collect()

    def no_service(url):
        return 503, None

    assert harvest(no_service) == []
    listed = harvest(service)
    assert ("national", DAY, 1, 1) in {(m.level, m.day, m.layers, m.times) for m in listed}
    responses = spark.read.parquet(f"{root}/responses/{DAY}")
    fetched = responses.count()
    # All requests have a usable response, so the next run sends none.
    assert harvest(no_service) == listed and spark.read.parquet(f"{root}/responses/{DAY}").count() == fetched
