"""How texts are handed to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_ROWS = 1_000


def short_batches(df: DataFrame) -> DataFrame:
    """``df``, whose session hands texts to Python in batches of ``BATCH_ROWS`` rows
    unless it sets ``spark.sql.execution.arrow.maxRecordsPerBatch`` itself.

    Spark's own 10,000 rows suit numbers; as many texts take tens of MB, several times over.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if conf.get(key, None) is None:
        conf.set(key, str(BATCH_ROWS))
    return df
