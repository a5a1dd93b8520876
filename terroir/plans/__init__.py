"""Queries over the land-use tables.

* :mod:`terroir.plans.crops`: farm parcel statistics and dashboard tables.
* :mod:`terroir.plans.cover`: land cover statistics and dashboard tables.
* :mod:`terroir.plans.shapes`: table-wide geometry jobs.
* :mod:`terroir.plans.exports`: web-map GeoJSON exports, manifests and readers.

Each query is a function of DataFrames; the ``*_job(spark, root)`` functions read
the tables stored as ``<root>/<table>.parquet`` and return the query's DataFrame.
"""
