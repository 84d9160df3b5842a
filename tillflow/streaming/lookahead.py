"""Buffers streaming rows until subsequent rows have arrived, so that batch operators can look ahead.

Rows are buffered in sliding windows that are two spans long and slide by one span. When the watermark
closes a window, every row in its first half has a full span of lookahead, and the whole window is
emitted in one batch. Each buffered row is a separate state entry, so hot keys do not accumulate
large lists and idle keys retain no state.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, unix_millis, when


def buffer_with_lookahead(
    df: DataFrame,
    key_col: str,
    span_ms: int,
    only_next: bool = False,
    own_columns: Collection[str] = (),
) -> DataFrame:
    """Buffer rows and emit them as each window closes. Requires `ts`, `seq` and a watermarked `event_time`.

    Each row is emitted with `is_own` true in the window whose first half contains it, and again as a
    lookahead row in the previous window; `window_ms` is the window start. With `only_next`, only the
    earliest lookahead row per key is kept. Columns in `own_columns` are null in lookahead rows.
    """
    window = F.window(
        "event_time", f"{2 * span_ms} milliseconds", f"{span_ms} milliseconds"
    )
    is_own = col("is_own")
    value_cols = [name for name in df.columns if name not in (key_col, "event_time")]
    payload = struct(
        is_own,
        *(when(is_own, col(c)).alias(c) if c in own_columns else c for c in value_cols),
    )
    return (
        df.withColumn("window", window)
        .withColumn("is_own", col("ts") < unix_millis("window.start") + span_ms)
        .groupBy("window", key_col, when(is_own, col("seq")) if only_next else "seq")
        .agg(min_by(payload, struct("ts", "seq")).alias("row"))
        .select(unix_millis("window.start").alias("window_ms"), key_col, "row.*")
    )
