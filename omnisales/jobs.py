"""The catalog of jobs: every job name mapped to its function of (spark, data_dir).

Run one from the command line with ``python -m omnisales <job> <data_dir>``.
``reference_sql()`` gathers the DuckDB reference SQL that the test suite
compares jobs against, for the jobs whose result SQL can state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from omnisales.operators import (
    after_sales, baskets, breakdowns, catalog_history, customer_records, customers, journeys, ledger, loyalty, products,
    profiles, quality, reports, sampling, timeseries, upserts,
)
from omnisales.plans import analytics, insights, star, synthesis, warehouse
from omnisales.plans import quality as quality_jobs
from omnisales.plans import reports as report_jobs
from omnisales.sqlcheck import duckdb_query

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (star, report_jobs, analytics, quality_jobs, warehouse, synthesis, insights)
_EXCLUDED = {"read_stored_fact", "store_fact", "store_star", "count_star", "publish_reports", "store_erased", "refresh_fact_partitions",
             "merge_into_table", "csv_sink", "export_reports", "report_frames", "csv_header", "csv_scan",
             "load_raw_layer", "infer_csv_schema", "csv_infer_schema", "write_raw_files"}


def _jobs() -> dict[str, Job]:
    import inspect

    out: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _EXCLUDED or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


JOBS: dict[str, Job] = _jobs()


def reference_sql() -> dict[str, str]:
    """DuckDB SQL per job, over the raw tables registered as views under their names."""
    out: dict[str, str] = {}
    for module in (reports, customers, products, timeseries, quality, breakdowns, upserts, sampling, baskets, catalog_history,
                   after_sales, customer_records, journeys, ledger, loyalty, profiles):
        out.update({name: duckdb_query(body) for name, body in module.reference_sql().items()})
    return out
