"""tidemark: time-series downsampling on Spark.

Thin each series to its last samples per minute, snapshot, keep a retention
window, aggregate fields into fixed time bins and upsert the rollups into a
store, all with built-in DataFrame operations. See the README for a tour.
"""

__version__ = "0.1.0"
