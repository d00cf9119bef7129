"""Readers for feed tables, landing CSV files and written warehouse tables."""
