"""Deployment settings and Spark session configuration for the CLI.

A setting such as ``database.url`` is read from the Spark property ``spark.clickloom.database.url`` (so it can be set
in a ``--properties-file``), falling back to the environment variable ``CLICKLOOM_DATABASE_URL``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

TASK_PARAMETERS = "task.parameters"
TASK_LIMIT = "task.limit"
RESULTS = "results"
DATABASE_URL = "database.url"
DATABASE_USER = "database.user"
DATABASE_PASSWORD = "database.password"
DATABASE_CLASS = "database.class"
BROKER = "broker"
TOPIC = "topic"
STREAM_BYTES = "stream.bytes"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_setting(
    spark: SparkSession, name: str, default: str | None = None
) -> str | None:
    """Return a setting from the Spark config or the environment, or ``default`` if neither defines it."""
    value = spark.conf.get(f"spark.clickloom.{name}", None)
    if value is None:
        value = os.environ.get(f"CLICKLOOM_{name.replace('.', '_').upper()}", default)
    return value


def build_session(
    app_name: str, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults. The master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(options or {})})
        .getOrCreate()
    )


@contextmanager
def session_defaults(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any options not already set on the session, for queries started within the block."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
