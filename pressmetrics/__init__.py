"""Spark analytics for a newspaper group's print, advertising and digital-readiness data.

The package cleans raw monthly print sales, quarterly ad revenue, city readiness
indicators and digital pilot results, audits them for missing and repeated rows,
and composes reusable DataFrame operators into circulation, waste, revenue and
digital-relaunch reports.  Every job is a lazy DataFrame plan; nothing is
collected to the driver.
"""

from pressmetrics.session import get_session, scratch_root
from pressmetrics.sources.tables import Tables, load_table

__all__ = ["Tables", "get_session", "load_table", "scratch_root"]
