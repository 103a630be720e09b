"""tapline: record-tracing batch jobs on Spark DataFrames.

Each job keeps a "tap" (the suspect rows it was asked to look at), a
downstream "result", and a "trace" that leads from the tap back to the
exact input records behind it.  Everything is expressed with built-in
Spark SQL expressions so Catalyst can push filters into the scan, prune
columns and plan joins and aggregations for a cluster.
"""

__version__ = "0.1.0"
