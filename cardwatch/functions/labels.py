"""Expressions for the producer-supplied payment labels `anomaly` and `anomaly_type`."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, translate, trim


def is_anomaly() -> Column:
    """Check whether the payment is labelled anomalous; a null label counts as normal."""
    return col("anomaly").eqNullSafe(True)


def scenario() -> Column:
    """Return the fraud scenario label, trimmed and lowercased, or null if missing or empty."""
    normalized = translate(
        trim("anomaly_type"), string.ascii_uppercase, string.ascii_lowercase
    )
    return nullif(normalized, lit(""))
