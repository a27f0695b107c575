"""Wiki link-graph and staleness analytics on Apache Spark.

A page is *outdated* when a page it links to was changed on a later day. The package loads a wiki's SQL
dumps, measures that lag, and reports the most outdated page of each large category.
"""
