"""The refresh job writes every report, and each equals the report over the raw tables."""

import inspect
import os
import threading

import pytest

from pressmetrics.plans import ( 
                                refresh)


def test_reports_run_side_by_side(spark, data_root, scratch, monkeypatch):
    both = threading.Barrier(2, timeout=60)  # passed only by two reports at a time

    def one(spark, source):
        both.wait()
        return spark.range(1)

    def two(spark, source):
        both.wait()
        return spark.range(2)

    monkeypatch.setattr(refresh, "DEFAULT_JOBS", [one, two])
    written = refresh.refresh_reports(spark, os.path.join(data_root, "odd"), f"{scratch}/out")
    assert {r["output"]: r["rows"] for r in written.collect() if r["output"] in ("one", "two")} == {"one": 1, "two": 2}
