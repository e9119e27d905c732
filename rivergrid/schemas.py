"""Declared schemas of every stored and landed table.

Codes are text with leading zeros; nothing is inferred, so ``00060`` never
turns into ``60``.
"""

from __future__ import annotations

from pyspark.sql import types as T

READING_ARRIVALS = (
    "ingest_seq long, ts timestamp, seriesid string, familyid string, paramcd string, "
    "value double, qualifiers string, imported timestamp, updated timestamp, request_day date"
)

OBSERVATIONS = (
    "ts timestamp, seriesid string, familyid string, paramcd string, value double, "
    "validated int, imported timestamp, updated timestamp"
)

WATERML_PAYLOADS = (
    "request_id long, attempt int, url string, site_count int, start_date date, "
    "end_date date, fetched_at timestamp, http_status int, body string"
)

RDB_PAYLOADS = (
    "request_id long, kind string, area_cd string, url string, fetched_at timestamp, "
    "http_status int, body string"
)

ACTIVE_SITES = (
    "agency_cd string, site_no string, station_nm string, site_tp_cd string, lat_va string, "
    "long_va string, dec_lat_va double, dec_long_va double, coord_meth_cd string, "
    "coord_acy_cd string, coord_datum_cd string, dec_coord_datum_cd string, district_cd string, "
    "state_cd string, county_cd string, country_cd string, land_net_ds string, map_nm string, "
    "map_scale_fc string, alt_va double, alt_meth_cd string, alt_acy_va double, "
    "alt_datum_cd string, huc_cd string, basin_cd string, topo_cd string, instruments_cd string, "
    "construction_dt string, inventory_dt string, drain_area_va double, "
    "contrib_drain_area_va double, tz_cd string, local_time_fg string, reliability_cd string, "
    "gw_file_cd string, nat_aqfr_cd string, aqfr_cd string, aqfr_type_cd string, "
    "well_depth_va double, hole_depth_va double, depth_src_cd string, project_no string"
)

SITE_ASSETS = (
    "agency_cd string, site_no string, station_nm string, site_tp_cd string, "
    "dec_lat_va double, dec_long_va double, coord_acy_cd string, dec_coord_datum_cd string, "
    "alt_va double, alt_acy_va double, alt_datum_cd string, huc_cd string, data_type_cd string, "
    "parm_cd string, stat_cd string, dd_nu int, loc_web_ds string, medium_grp_cd string, "
    "parm_grp_cd string, srs_id long, access_cd string, begin_date date, end_date date, "
    "count_nu int"
)

PARAM_CODES = (
    "parameter_cd string, parameter_group_nm string, parameter_nm string, casrn string, "
    "srsname string, parameter_units string"
)

VARIABLE_ATTRIBUTES = "varid string, attname string, attval string"

AREAS = "area_cd string, area_abbr string, area_nm string, harvested boolean"

SITE_METADATA = (
    "familyid string, site_no string, dd_nu int, station_nm string, site_tp_cd string, "
    "dec_lat_va double, dec_long_va double, dec_coord_datum_cd string, alt_va double, "
    "alt_datum_cd string, huc_cd string, tz_cd string, agency_cd string, district_cd string, "
    "state_cd string, county_cd string, country_cd string, huc_l1 string, huc_l2 string, "
    "huc_l3 string, nfie_hydro_region_num string, nfie_hydro_region_name string"
)

SENSOR_METADATA = "familyid string, parm_cd string, loc_web_ds string"

TABLES = {
    "reading_arrivals": READING_ARRIVALS,
    "waterml_payloads": WATERML_PAYLOADS,
    "audit_payloads": WATERML_PAYLOADS,
    "rdb_payloads": RDB_PAYLOADS,
    "active_sites": ACTIVE_SITES,
    "site_assets": SITE_ASSETS,
    "param_codes": PARAM_CODES,
    "variable_attributes": VARIABLE_ATTRIBUTES,
    "areas": AREAS,
}


def struct(ddl: str) -> T.StructType:
    """A DDL column list as a ``StructType``."""
    return T._parse_datatype_string(ddl)


def names(ddl: str) -> list[str]:
    """Column names of a DDL column list, in order."""
    return [f.name for f in struct(ddl).fields]
