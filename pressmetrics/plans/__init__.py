"""The jobs a user runs: cleaning, audits and reports.

Every job takes ``(spark, source, **parameters)`` where ``source`` is a folder
of raw Parquet tables, ``None`` for catalog tables, or a ``Tables`` holder, and
returns a lazy DataFrame.
"""
