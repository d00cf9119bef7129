"""Continuous loading: landing drops streamed into Bronze and merged into Silver."""
