"""RDB listings: a brute-force split in Python against the Spark reader."""

import datetime as dt

from rivergrid.plans import ingest
from rivergrid.schemas import RDB_PAYLOADS, names
from rivergrid.schemas import ACTIVE_SITES
from rivergrid.sources import rdb
from tests.conftest import data_dir


def brute_force(rows, kind):
    out = []
    for request_id, k, status, body in rows:
        if k != kind or status != 200 or body is None:
            continue
        lines = [ln for ln in body.replace("\r\n", "\n").split("\n") if not ln.startswith("#")]
        if len(lines) < 2:
            continue
        header = lines[0].split("\t")
        for line in lines[2:]:
            if line == "":
                continue
            fields = line.split("\t")
            rec = {h: (fields[i] if i < len(fields) and fields[i] != "" else None) for i, h in enumerate(header)}
            out.append((request_id, rec.get("site_no"), rec.get("station_nm"), rec.get("huc_cd")))
    return sorted(out, key=repr)


def test_site_scan_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/rdb_payloads.parquet")
            .select("request_id", "kind", "http_status", "body").collect()]
    got = sorted(((r.request_id, r.site_no, r.station_nm, r.huc_cd)
                  for r in ingest.rdb_site_scan(spark, folder).collect()), key=repr)
    assert got == brute_force(rows, "sites")
    assert len(got) > 10


def test_asset_scan_has_ids(spark):
    folder = data_dir("odd")
    df = ingest.rdb_asset_scan(spark, folder)
    bad = df.where("dd_nu IS NOT NULL AND familyid IS NULL AND agency_cd IS NOT NULL AND site_no IS NOT NULL")
    assert bad.count() == 0
    assert df.count() > 0


def test_dirty_listing(spark):
    # A made-up listing: comment lines, a quote and a hash inside a name, a
    # number with a leading space and no leading zero, an empty last field,
    # a blank line, plus a header-only listing and a failed request.
    cols = names(ACTIVE_SITES)
    header = "\t".join(cols)
    types = "\t".join("5s" for _ in cols)

    def line(**kv):
        return "\t".join(kv.get(c, "") for c in cols)

    body = "\n".join([
        "# listing", "#", header, types,
        line(agency_cd="SYN", site_no="00000007", station_nm='X "Y" #2 ', alt_va=" .5", huc_cd="05"),
        "",
        line(agency_cd="SYN", site_no="00000008", station_nm="z", alt_va="abc", project_no=""),
    ])
    t = dt.datetime(2031, 3, 31, tzinfo=dt.timezone.utc)
    rows = [(1, "sites", "01", "u?period=P5W", t, 200, body),
            (2, "sites", "02", "u", t, 200, "# none\n" + header + "\n" + types + "\n"),
            (3, "sites", "03", "u", t, 503, None)]
    p = spark.createDataFrame(rows, RDB_PAYLOADS)
    got = {r.site_no: r for r in rdb.typed_fields(rdb.data_lines(p, "sites"), ACTIVE_SITES).collect()}
    assert set(got) == {"00000007", "00000008"}
    a = got["00000007"]
    assert (a.station_nm, a.alt_va, a.huc_cd, a.project_no) == ('X "Y" #2 ', 0.5, "05", None)
    assert got["00000008"].alt_va is None
