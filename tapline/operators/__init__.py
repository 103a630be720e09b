"""DataFrame operators the jobs are made of: row provenance, the join and
aggregation shapes the record-tracing jobs use, and a grid-partitioned
overlap join for boxes."""
