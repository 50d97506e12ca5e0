"""Build all tables of a model in dependency order, starting with the primary tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial
from graphlib import CycleError, TopologicalSorter
from itertools import pairwise

from pyspark.sql import SparkSession

from monthmill.plans.build import TableBuild, build_table
from monthmill.plans.report import BuildReport
from monthmill.session import run_concurrently


def build_model(
    spark: SparkSession, builds: Sequence[TableBuild], max_parallel: int = 4
) -> list[BuildReport]:
    """Build tables in dependency order and return their reports in input order.

    All build definitions are validated before anything is written. A failed table blocks its
    direct and transitive dependents; unrelated tables are still built.
    """
    return run_in_dependency_order(
        spark, builds, partial(build_table, spark), max_parallel
    )


def run_in_dependency_order(
    spark: SparkSession,
    builds: Sequence[TableBuild],
    build_fn: Callable[[TableBuild, list[BuildReport]], BuildReport],
    max_parallel: int = 4,
) -> list[BuildReport]:
    """Call ``build_fn`` with each build and the reports of its upstream tables."""
    reports: dict[str, BuildReport] = {}

    def run_build(build: TableBuild) -> BuildReport:
        return build_fn(build, [reports[name] for name in build.after])

    for level in validate_model(builds):
        for report in run_concurrently(spark, run_build, level, max_parallel):
            reports[report.table.name] = report
    return [reports[build.table.name] for build in builds]


def build_all(spark: SparkSession, builds: Sequence[TableBuild]) -> None:
    """Build all tables of a model, then raise ``BuildFailed`` for the first failure, if any."""
    for report in sorted(build_model(spark, builds), key=lambda report: report.refused):
        report.raise_on_failure()


def validate_model(builds: Sequence[TableBuild]) -> list[list[TableBuild]]:
    """Return builds grouped by dependency level. Raise ``ValueError`` if the model is invalid."""
    name_counts = Counter(build.table.name.lower() for build in builds)
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(
            f"Tables are described more than once: {', '.join(duplicates)}"
        )
    for location, next_location in pairwise(
        sorted(f"{build.table.location}/" for build in builds)
    ):
        if next_location.startswith(location):
            raise ValueError(
                f"Each table needs a folder of its own, but {location} is shared"
            )
    builds_by_name = {build.table.name: build for build in builds}
    for name, build in builds_by_name.items():
        build.table.check_types()
        if unknown_deps := [dep for dep in build.after if dep not in builds_by_name]:
            raise ValueError(
                f"{name} is to be built after undescribed tables: {unknown_deps}"
            )

    sorter = TopologicalSorter(
        {name: build.after for name, build in builds_by_name.items()}
    )
    try:
        sorter.prepare()
    except CycleError as error:
        raise ValueError(
            f"Tables depend on each other in a circle: {error.args[1]}"
        ) from error
    levels = []
    while ready := sorter.get_ready():
        levels.append([builds_by_name[name] for name in ready])
        sorter.done(*ready)
    return levels
