"""Runnable jobs and table-level entry points: each reads the named tables of a data folder."""
