"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

Beside each job whose result SQL can state, a ``*_SQL`` constant holds that
SQL in DuckDB's dialect over the same tables, used as an independent check.
"""
