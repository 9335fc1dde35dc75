"""lifespark: user-lifecycle analytics on Apache Spark.

From a play log the library labels users New, Active or Dormant over a
trailing window of days, keeps a registry of the run date on which each user
was first seen, compares dated state snapshots to count moves between
states, and exports any table, nested columns included, as delimited text.

Every job is a function from DataFrames to DataFrames built from Spark's
built-in expressions, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
