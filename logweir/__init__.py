"""Spark jobs that turn a web-hosting fleet's raw log feeds into warehouse tables and reports."""

__version__ = "0.1.0"
