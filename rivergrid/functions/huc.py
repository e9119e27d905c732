"""Watershed codes: hierarchy prefixes and hydrologic region groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivergrid.settings import HYDRO_REGIONS


def huc_prefix(huc_cd: Column, n: int) -> Column:
    """First ``n`` characters of any code; '' stays '' and null stays null."""
    return F.substring(huc_cd, 1, n)


def huc_levels(huc_cd: Column) -> dict[str, Column]:
    """The four enclosing watershed codes of a hydrologic unit code."""
    return {f"huc_l{i}": huc_prefix(huc_cd, 2 * i) for i in (1, 2, 3, 4)}


def _region_lookup(huc_l1: Column, pick: int) -> Column:
    expr = None
    for prefix, entry in HYDRO_REGIONS.items():
        cond = huc_l1 == F.lit(prefix)
        expr = F.when(cond, F.lit(entry[pick])) if expr is None else expr.when(cond, F.lit(entry[pick]))
    return expr


def region_number(huc_l1: Column) -> Column:
    """Region group number of a two-digit prefix (text compare), else null."""
    return _region_lookup(huc_l1, 0)


def region_name(huc_l1: Column) -> Column:
    """Region group name of a two-digit prefix (text compare), else null."""
    return _region_lookup(huc_l1, 1)
