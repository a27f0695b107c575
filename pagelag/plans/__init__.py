"""The staleness report and its upstream derived tables."""
