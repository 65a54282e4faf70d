"""fleetlens: taxi-availability analytics on Apache Spark.

Snapshots of available-taxi positions and district outlines go in; per-district
counts (latest, per snapshot, per event-time window), calendar features,
timeline slices, hotspots and density grids come out, as batch DataFrames or
Structured Streaming queries.
"""

__version__ = "0.1.0"
