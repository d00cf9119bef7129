"""End-to-end plans: the layered warehouse, report queries, load jobs and the daily run."""
