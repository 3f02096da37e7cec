"""Runnable jobs: derived-table catalog, per-query jobs and whole runs."""
