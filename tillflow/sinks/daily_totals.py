"""Persisted daily aggregates with an exact distinct count and support for late-arriving rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.types import StructType

from tillflow.functions.numbers import total
from tillflow.operators.rows import union_all
from tillflow.schemas import LONG, TEXT, build_schema
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.storage import Folder


class DailyTotals:
    """Incrementally updated aggregates with one row per day `dt` and `group`.

    Each row holds the aggregated `measures`, `member_ct` (the number of distinct non-null values
    of `member`) and `load_ct` (the number of batches that contributed).
    The distinct members are stored alongside the totals, and each batch commits both atomically.
    A batch reads and writes only the affected date partitions.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        group: str,
        member: str,
        measures: Mapping[str, Callable[[str], Column]],
        max_segments: int | None = 16,
    ):
        self._keys = ["dt", group]
        self._member = member
        self._measures = measures
        # A total's `seq` counts its batches, so the latest version wins even if batches load out of order.
        storage_schema = build_schema(
            schema, part=TEXT, dt=TEXT, member_ct=LONG, seq=LONG
        )
        self._table = KeyedTable(
            folder,
            storage_schema,
            ["part", *self._keys, member],
            ["part", "dt"],
            max_segments=max_segments,
        )

    def load(
        self, df: DataFrame, batch_id: int, days: Sequence[str] | None = None
    ) -> None:
        """Add a batch with `dt`, group, member and measure columns. Idempotent per `batch_id`.

        Pass the `days` the batch covers, if known, to avoid an extra scan of `df`.
        """
        if self._table.has_merged(batch_id):
            return
        if days is None:
            # There are few enough dates to collect, and listing them enables partition pruning.
            days = [row.dt for row in df.select("dt").distinct().collect()]
        date_filter = col("dt").isin(*days)
        part = col("part")
        known_members_df = self._table.versions().filter(
            date_filter & (part == "members")
        )
        previous_totals_df = self._table.read().filter(date_filter & (part == "totals"))
        updates_df = (
            union_all([previous_totals_df, self._contributions(df, known_members_df)])
            .groupBy(part, *self._keys, self._member)
            .agg(
                *self._folds(),
                total("member_ct").alias("member_ct"),
                (total("seq") + 1).alias("seq")
            )
            .filter("in_load")
        )
        self._table.merge(updates_df, batch_id, is_combined=True)

    def read(self) -> DataFrame:
        """Return the current totals."""
        totals_df = self._table.read().filter(col("part") == "totals")
        return totals_df.select(
            *self._keys, *self._measures, "member_ct", col("seq").alias("load_ct")
        )

    def _contributions(self, df: DataFrame, known_members_df: DataFrame) -> DataFrame:
        """Return the batch's partial aggregates per member, plus an extra row recording each new member."""
        keys = [*self._keys, self._member]
        member = col(self._member)
        dfs = [
            df.withColumn("in_load", lit(True)),
            known_members_df.select(*keys, lit(True).alias("is_known")),
        ]
        is_new = member.isNotNull() & col("is_known").isNull()
        parts = when(is_new, lit(["totals", "members"])).otherwise(lit(["totals"]))
        return (
            union_all(dfs)
            .groupBy(*keys)
            .agg(*self._folds(), F.max("is_known").alias("is_known"))
            .filter("in_load")
            .withColumns({"member_ct": is_new.cast("int"), "part": explode(parts)})
            .withColumn(self._member, when(col("part") == "members", member))
        )

    def _folds(self) -> list[Column]:
        return [
            agg_fn(name).alias(name)
            for name, agg_fn in {**self._measures, "in_load": F.max}.items()
        ]
