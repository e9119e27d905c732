"""SQL building blocks shared by the reference statements of the queries."""

# Upserted readings: the newest arrival's value, flag and updated, the first
# arrival's ids and imported, per (ts, seriesid).
UPSERTED_CTE = """
arrivals AS (
  SELECT * FROM reading_arrivals WHERE ts IS NOT NULL AND seriesid IS NOT NULL
),
last_arrival AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ts, seriesid ORDER BY ingest_seq DESC) AS rn
                 FROM arrivals) WHERE rn = 1
),
first_arrival AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ts, seriesid ORDER BY ingest_seq) AS rn
                 FROM arrivals) WHERE rn = 1
),
upserted AS (
  SELECT l.ts, l.seriesid, f.familyid, f.paramcd, l.value,
         CASE WHEN l.qualifiers = 'A' THEN 1 ELSE 0 END AS validated, f.imported, l.updated
  FROM last_arrival l JOIN first_arrival f ON l.ts = f.ts AND l.seriesid = f.seriesid
)"""

# Readings with local day (-06:00) and epoch seconds rounded half to even;
# cells keep the later ts when two readings of a series share a second.
READINGS_CTE = UPSERTED_CTE + """,
readings AS (
  SELECT *, CAST(timezone('UTC', ts) - INTERVAL 6 HOUR AS DATE) AS day,
         CAST(round_even(epoch_us(ts) / 1000000.0, 0) AS BIGINT) AS time
  FROM upserted
),
cells AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY day, familyid, paramcd, time ORDER BY ts DESC) AS rc
                 FROM readings) WHERE rc = 1
),
axis AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY time) AS INTEGER) AS ts_idx, time
  FROM (SELECT DISTINCT day, time FROM readings)
),
grid AS (
  SELECT f.day, f.familyid, p.paramcd
  FROM (SELECT DISTINCT day, familyid FROM readings) f
  JOIN (SELECT DISTINCT day, paramcd FROM readings) p ON f.day = p.day
),
padded AS (
  SELECT g.day, g.familyid, g.paramcd, a.time, c.value, c.validated
  FROM grid g JOIN axis a ON g.day = a.day
  LEFT JOIN cells c ON c.day = g.day AND c.familyid = g.familyid AND c.paramcd = g.paramcd AND c.time = a.time
)"""

# Site dimension: one row per family of the catalog, inventory columns from
# the (agency_cd, site_no) site, HUC prefixes and region group.
SITE_METADATA_CTE = """
fam_assets AS (
  SELECT agency_cd || ':' || site_no || ':00011:' ||
         CASE WHEN length(CAST(dd_nu AS VARCHAR)) >= 5 THEN CAST(dd_nu AS VARCHAR)
              ELSE lpad(CAST(dd_nu AS VARCHAR), 5, '0') END AS familyid,
         agency_cd, site_no, dd_nu, station_nm, site_tp_cd, dec_lat_va, dec_long_va,
         dec_coord_datum_cd, alt_va, alt_datum_cd, huc_cd
  FROM site_assets WHERE dd_nu IS NOT NULL
),
fam AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY familyid
      ORDER BY agency_cd NULLS FIRST, site_no NULLS FIRST, dd_nu NULLS FIRST, station_nm NULLS FIRST,
               site_tp_cd NULLS FIRST, dec_lat_va NULLS FIRST, dec_long_va NULLS FIRST,
               dec_coord_datum_cd NULLS FIRST, alt_va NULLS FIRST, alt_datum_cd NULLS FIRST,
               huc_cd NULLS FIRST) AS rf
    FROM fam_assets WHERE familyid IS NOT NULL) WHERE rf = 1
),
sites1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY agency_cd, site_no
      ORDER BY tz_cd NULLS FIRST, district_cd NULLS FIRST, state_cd NULLS FIRST,
               county_cd NULLS FIRST, country_cd NULLS FIRST) AS rs
                 FROM active_sites) WHERE rs = 1
),
site_meta_base AS (
  SELECT f.familyid, f.site_no, f.dd_nu, f.station_nm, f.site_tp_cd, f.dec_lat_va, f.dec_long_va,
         f.dec_coord_datum_cd, f.alt_va, f.alt_datum_cd, f.huc_cd, s.tz_cd, s.agency_cd,
         s.district_cd, s.state_cd, s.county_cd, s.country_cd,
         substr(f.huc_cd, 1, 2) AS huc_l1, substr(f.huc_cd, 1, 4) AS huc_l2, substr(f.huc_cd, 1, 6) AS huc_l3
  FROM fam f LEFT JOIN sites1 s ON f.agency_cd = s.agency_cd AND f.site_no = s.site_no
),
site_meta AS (
  SELECT *,
    CASE WHEN huc_l1 IN ('05','06','07','08','10','11') THEN '08'
         WHEN huc_l1 IN ('14','15') THEN '15'
         WHEN huc_l1 IN ('01','02','03','04','09','12','13','16','17','18') THEN huc_l1 END
      AS nfie_hydro_region_num,
    CASE huc_l1 WHEN '01' THEN 'New England' WHEN '02' THEN 'Mid-Atlantic'
      WHEN '03' THEN 'South Atlantic-Gulf' WHEN '04' THEN 'Great Lake'
      WHEN '05' THEN 'Mississippi' WHEN '06' THEN 'Mississippi' WHEN '07' THEN 'Mississippi'
      WHEN '08' THEN 'Mississippi' WHEN '10' THEN 'Mississippi' WHEN '11' THEN 'Mississippi'
      WHEN '09' THEN 'Souris-Red-Rainy' WHEN '12' THEN 'Texas-Gulf' WHEN '13' THEN 'Rio Grande'
      WHEN '14' THEN 'Colorado' WHEN '15' THEN 'Colorado' WHEN '16' THEN 'Great Basin'
      WHEN '17' THEN 'Pacific Northwest' WHEN '18' THEN 'California' END AS nfie_hydro_region_name
  FROM site_meta_base
)"""


def with_ctes(*ctes: str, body: str) -> str:
    """A statement with the given CTE blocks joined before ``body``."""
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n" + body
