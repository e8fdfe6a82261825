"""Runnable jobs: each takes ``(spark, path)``, reads the tables under ``path`` and
returns the job's result DataFrame. Keyword arguments carry the job's parameters."""
