"""Every job by name, for the command line and for schedulers that call jobs by name.

A job is a function ``<name>_job`` of (spark, folder) in one of these modules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitenrich.plans import enrichment, identities, landing, messages, repairs, reports, squads, upserts
from pitenrich.streaming import daily_books, enrichment_job, jobs

MODULES = [enrichment, identities, landing, messages, repairs, reports, squads, upserts, jobs, daily_books, enrichment_job]

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name.removesuffix("_job"): function
    for module in MODULES for name, function in vars(module).items() if name.endswith("_job") and function.__module__ == module.__name__}
