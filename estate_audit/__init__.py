"""Database license audits on Spark: from raw usage evidence to hosts, clusters and licenses."""
