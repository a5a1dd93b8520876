"""Land-use analytics on Spark: farm parcels, land cover and the crop dictionary.

Subpackages:

* :mod:`terroir.sources` and :mod:`terroir.sinks`: Parquet, JSON, GeoJSON and workbook I/O.
* :mod:`terroir.functions`: column expressions (rounding, slugs, labels, projection).
* :mod:`terroir.geometry`: JTS geometry functions on WKB columns, run in the executor JVMs.
* :mod:`terroir.operators`: labelling joins, aggregations and ranking.
* :mod:`terroir.plans`: the statistics, dashboard tables, geometry jobs and exports.
* :mod:`terroir.streaming`: statistics kept up to date while files arrive.
"""
