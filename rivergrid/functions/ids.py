"""Series and family identifiers.

A series is ``agency:site:parameter:statistic:method`` and a family (one
cube layer) is ``agency:site:statistic:method``; the method number is
zero-padded to five digits and kept whole when longer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivergrid.settings import STAT_CD


def padded_method(method: Column) -> Column:
    """Method number as text, zero-padded to 5 digits; null stays null."""
    return F.when(method.isNotNull(), F.format_string("%05d", method.cast("long")))


def series_id(agency: Column, site: Column, parm: Column, method: Column,
              stat: str = STAT_CD) -> Column:
    """``agency:site:parm:stat:method``; null when any part is null."""
    return F.concat(agency, F.lit(":"), site, F.lit(":"), parm, F.lit(":"),
                    F.lit(stat), F.lit(":"), padded_method(method))


def family_id(agency: Column, site: Column, method: Column, stat: str = STAT_CD) -> Column:
    """``agency:site:stat:method``; null when any part is null."""
    return F.concat(agency, F.lit(":"), site, F.lit(":"), F.lit(stat), F.lit(":"),
                    padded_method(method))


def method_number(text: Column) -> Column:
    """A method id text as an integer, null when it is not a whole number."""
    return F.when(F.trim(text).rlike(r"^[0-9]+$"), F.trim(text).try_cast("long"))


def series_id_from_name(name: Column, method_text: Column) -> Column:
    """Series id from a response name ``agency:site:parm:stat`` and a method id."""
    return F.concat(name, F.lit(":"), padded_method(method_number(method_text)))


def family_id_from_name(name: Column, method_text: Column) -> Column:
    """Family id from a response name: tokens 1, 2 and 4 plus the padded method."""
    parts = F.split(name, ":")
    return F.concat(F.get(parts, 0), F.lit(":"), F.get(parts, 1), F.lit(":"),
                    F.get(parts, 3), F.lit(":"), padded_method(method_number(method_text)))


def site_of_family(familyid: Column) -> Column:
    """The site number, second token of a family or series id."""
    return F.get(F.split(familyid, ":"), 1)
