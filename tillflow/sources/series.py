"""Readers for monthly time series stored in plain text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, get, split, trim
from pyspark.sql.types import StructType

from tillflow.functions.numbers import try_cast_strict
from tillflow.schemas import INT, MONEY, MONEY_TOTAL, TEXT, build_schema

MONTHLY_VALUES = build_schema(site=TEXT, year=INT, month=INT, value=MONEY)
MONTHLY_TOTALS = build_schema(site=TEXT, year=INT, month=INT, value=MONEY_TOTAL)


def read_text_table(
    spark: SparkSession,
    path: str,
    schema: StructType = MONTHLY_VALUES,
    comment_prefix: str = "#",
) -> DataFrame:
    """Read lines of fields delimited by one or more spaces. Missing or malformed fields become null.

    Blank lines and comment lines are skipped wherever they appear, so the files remain splittable.
    """
    line = trim("value")
    lines_df = spark.read.text(path).filter(
        (line != "") & ~line.startswith(comment_prefix)
    )
    return lines_df.select(split(line, " +").alias("fields")).select(
        *(
            try_cast_strict(get("fields", i), f.dataType).alias(f.name)
            for i, f in enumerate(schema)
        )
    )


def read_csv_series(
    spark: SparkSession, path: str, schema: StructType = MONTHLY_TOTALS
) -> DataFrame:
    """Read a headerless CSV with `year` and `month` columns and add a `month_label` such as `2024/2`."""
    df = spark.read.csv(path, schema=schema, header=False)
    return df.withColumn("month_label", concat_ws("/", "year", "month"))
