"""Job logging through the ``staypower`` logger."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("staypower")


def log_table(title: str, df: DataFrame, max_rows: int = 40) -> None:
    """Log the first `max_rows` rows as a text table. `df` is only evaluated if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        log.info("%s\n%s", title, df.limit(max_rows).toPandas().to_string(index=False))
