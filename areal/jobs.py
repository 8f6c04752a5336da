"""Shared job utilities: outcomes, exceptions and concurrent execution of Spark actions."""

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("areal")


class InputError(ValueError):
    """Raised when an input is invalid or unusable."""


class QualityCheckError(RuntimeError):
    """Raised when a result fails a data quality check required for serving."""


@dataclass(frozen=True)
class Outcome:
    """A job's output table, its metrics and a failure reason if it had no usable input."""

    table: DataFrame
    figures: dict[str, Any] = field(default_factory=dict)
    failure: str | None = None

    def report(self, job_name: str, **figures: Any) -> "Outcome":
        """Return a copy with `figures` merged into its metrics, and log it under `job_name`."""
        outcome = replace(self, figures={**self.figures, **figures})
        if outcome.failure:
            log.error("%s failed: %s %s", job_name, outcome.failure, outcome.figures)
        else:
            log.info("%s: %s", job_name, outcome.figures)
        return outcome


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise `InputError` if `df` is missing any of `columns`."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise InputError(f"{dataset_name} lack the columns {', '.join(missing)}")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
