"""Spark exception types and one-line error summaries for reports."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def summarize(error: Exception) -> str:
    """Return the first line of an error message, omitting the stack trace and query plan."""
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        message = cause.toString()
    else:
        message = str(error)
    return message.strip().partition("\n")[0] or type(error).__name__
