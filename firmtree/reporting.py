"""Logging for job reports."""

import logging

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


def log_report(title: str, report: DataFrame) -> None:
    """Log each row of a small ``report``. It is only computed if INFO logging is enabled."""
    if logger.isEnabledFor(logging.INFO):
        for row in report.toLocalIterator():
            metrics = ", ".join(
                f"{name}={value}" for name, value in row.asDict().items()
            )
            logger.info("%s: %s", title, metrics)
