"""Console sink for previewing job output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillflow.storage import create_scratch_folder


def preview(df: DataFrame, label: str, num_rows: int = 20) -> None:
    """Print the first `num_rows` rows of a table or micro-batch, each tagged with `label`."""
    df.select(lit(label).alias("label"), "*").show(num_rows, truncate=80)


def follow(stream_df: DataFrame, label: str, num_rows: int = 20) -> StreamingQuery:
    """Start a query that previews each micro-batch without affecting the stream's other consumers."""
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, _: preview(batch_df, label, num_rows)
        )
        .option(
            "checkpointLocation",
            create_scratch_folder(stream_df.sparkSession, "follow").path,
        )
        .trigger(processingTime="1 second")
        .start()
    )
