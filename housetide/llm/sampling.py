"""Size-limited sampling of labeled training data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64


def sample_to_byte_limit(
    examples: DataFrame, group: Column, max_bytes: int
) -> DataFrame:
    """Sample distinct (``text``, ``label``) rows until each ``group`` reaches ``max_bytes``.

    The text that crosses the limit is the last one included and is not truncated. ``draw`` holds
    the sampling order. Each group is sorted in a single task, so the caller must limit the number
    of distinct rows.
    """
    text_bytes = octet_length("text")
    preceding_bytes = (
        F.sum(text_bytes).over(Window.partitionBy("group").orderBy("draw", "label"))
        - text_bytes
    )
    return (
        examples.select("text", "label")
        .distinct()
        .withColumns({"group": group, "draw": xxhash64("label", "text")})
        .withColumn("before", preceding_bytes)
        .filter(col("before") < max_bytes)
        .drop("before")
    )
