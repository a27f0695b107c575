"""The serving layer: ad hoc SQL queries, category lookups and JSON output."""
