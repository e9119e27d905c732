"""rivergrid: Spark-native processing of water-gauge sensor time series.

The library turns raw service responses and site catalogs into a daily,
geographically subset sensor-by-time cube, and audits published cubes
against their source.  Every operator takes and returns DataFrames; I/O is
kept at the edges (``rivergrid.sources``), composed jobs live in
``rivergrid.plans`` and the incremental mode in ``rivergrid.streaming``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
