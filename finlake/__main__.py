"""Runs a job from the command line: ``python -m finlake nightly_refresh --sources DIR --lake DIR``.

The report is printed. A job that fails ends the process with an error that
names each failed check, so that a scheduler sees it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from finlake.finance import finance_suite
from finlake.plans import jobs
from finlake.session import configure
from finlake.sources import Lakehouse, read_sources


def run(spark: SparkSession, job: str, sources_dir: str, lake_dir: str, delivery: int | None = None) -> jobs.JobResult:
    """Runs a job over a folder of sources; raises :class:`finlake.plans.jobs.JobFailed` if it does not pass."""
    suite, lake, sources = finance_suite(), Lakehouse(lake_dir), read_sources(spark, sources_dir)

    def layer(name: str) -> dict:
        return lake.read_layer(spark, name, suite.entity_names)

    result = {
        "ingest_bronze": lambda: jobs.ingest_bronze(sources, lake, suite),
        "promote_silver": lambda: jobs.promote_silver(layer(jobs.BRONZE), lake, suite, delivery=delivery),
        "promote_valid_rows": lambda: jobs.promote_valid_rows(sources, lake, suite),
        "publish_gold": lambda: jobs.publish_gold(layer(jobs.SILVER), lake.read(spark, jobs.BRONZE, "lineitem"), lake),
        "monitor_order_totals": lambda: jobs.monitor_order_totals(*(lake.read(spark, jobs.SILVER, e) for e in ("orders", "lineitem")), lake),
        "nightly_refresh": lambda: jobs.nightly_refresh(spark, sources, lake, suite),
    }[job]()
    result.report.show(100, truncate=False)
    result.raise_if_failed()
    return result


def main() -> None:
    parser = argparse.ArgumentParser(prog="finlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["ingest_bronze", "promote_silver", "promote_valid_rows", "publish_gold", "monitor_order_totals", "nightly_refresh"])
    parser.add_argument("--sources", required=True, help="folder of the source tables")
    parser.add_argument("--lake", required=True, help="shared folder of the layers")
    parser.add_argument("--delivery", type=int, help="number under which promote_silver keeps its check results")
    chosen = parser.parse_args()
    run(configure(SparkSession.builder).getOrCreate(), chosen.job, chosen.sources, chosen.lake, chosen.delivery)


if __name__ == "__main__":
    main()
