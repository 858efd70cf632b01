"""closepass: close-approach screening for orbiting objects, written as Spark DataFrame jobs.

The library turns Two-Line Element feeds into an object catalog, propagates the catalog over a
UTC time grid, finds pairs of objects that pass close to each other with a spatial grid join,
merges the close samples into ranked encounter events with owners attached, and answers the
report queries of a dashboard over the published daily snapshots.

Every public function takes and returns DataFrames (or a SparkSession and paths), so the work is
planned by Catalyst and runs on the executors; nothing but single-row statistics and pointer
values is brought back to the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
