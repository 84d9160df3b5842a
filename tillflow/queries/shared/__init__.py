"""Shared helpers for the named queries: reporting period settings and SQL statement loading."""

import json
import re
from dataclasses import replace
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from tillflow.settings import Settings
from tillflow.storage import create_scratch_folder
from tillflow.warehouse import Warehouse

# The named queries use a fixed period so that their results are reproducible: the seed table
# snapshot was taken at the start of 22 February 2024, and the clock is frozen at the start of 7 March.
REPORTING_PERIOD = Settings(
    snapshot_time="2024-02-22 00:00:00",
    training_cut="2024-03-04 00:00:00",
    clock_ms=1_709_740_800_000,
)

# Spark session config key for a JSON object that overrides the reporting period settings.
SETTINGS_OPTION = "spark.tillflow.query.settings"


def open_warehouse(
    spark: SparkSession, data_dir: str, **overrides: object
) -> Warehouse:
    """Open a warehouse over the tables in `data_dir`, with outputs and state in a new scratch directory."""
    scratch_dir = create_scratch_folder(spark, "warehouse")
    output_dir = (scratch_dir / "output").path
    state_dir = (scratch_dir / "state").path
    settings = replace(
        REPORTING_PERIOD,
        **json.loads(spark.conf.get(SETTINGS_OPTION, "{}")) | overrides,
    )
    return Warehouse(spark, str(data_dir), output_dir, state_dir, settings)


def build_sql_statement(name: str) -> str:
    """Build a self-contained DuckDB statement from `<name>.sql`.

    A file can declare dependencies on other files with a `-- uses: a, b` line; these are inlined as CTEs.
    """
    ctes = [
        f"{dependency} AS (\n{_load_sql_files()[dependency]})"
        for dependency in _resolve_dependencies(name)
    ]
    body = _load_sql_files()[name]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body})" if ctes else body


def has_sql_statement(name: str) -> bool:
    return name in _load_sql_files()


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", _load_sql_files()[name], re.M))
    )
    return list(
        dict.fromkeys(
            cte_name
            for dep in direct_deps
            for cte_name in (*_resolve_dependencies(dep), dep)
        )
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parents[1].glob("*/*.sql")
    }
