"""DataFrame -> DataFrame stages of the rental and ownership reports.

Stages keep money in exact decimals; ``report`` converts the decimal columns a stage returns to
DOUBLE for publishing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def report(df: DataFrame) -> DataFrame:
    """Cast every decimal column to DOUBLE, keeping names and order."""
    return df.select(*[
        F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, DecimalType) else F.col(f.name)
        for f in df.schema.fields
    ])
