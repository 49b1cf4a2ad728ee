"""Exceptions for expected job failures."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Exceptions Spark raises when a source cannot be read.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


def get_error_summary(error: Exception) -> str:
    """Return the first line of a Spark error, without the stack trace."""
    return str(getattr(error, "java_exception", error)).strip().partition("\n")[0]


class CostloomError(Exception):
    """Base class for all costloom exceptions."""


class ConfigurationError(CostloomError):
    """Raised when a setting or argument is invalid."""


class SourceError(CostloomError):
    """Raised when a source is unreachable or is missing required columns."""


class StoreError(CostloomError):
    """Raised when the store rejects a change."""


class MissingRateError(CostloomError):
    """Raised when a load requires an exchange rate that is missing from the rate table."""


class UnbalancedRulesError(CostloomError):
    """Raised when an allocation source's percentages do not sum to 100."""


class EmptyLoadError(CostloomError):
    """Raised when a run finishes without loading any facts."""
