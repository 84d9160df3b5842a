"""JDBC source for querying an external SQL database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    split_by: str | None = None,
    partitions: int | None = None,
    camel_case: bool = False,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the result of `query`, in parallel range partitions of the integer column `split_by` if given.

    The partition bounds are the column's minimum and maximum. They do not filter the result: every
    row is read once, including those where the column is null.
    """
    properties = dict(properties or {})
    table = f"({query}) source_rows"
    partition_options = {}
    if split_by is not None:
        bounds_query = f"SELECT MIN({split_by}) AS low_key, MAX({split_by}) AS high_key FROM {table}"
        lower_bound, upper_bound = spark.read.jdbc(
            url, f"({bounds_query}) extremes", properties=properties
        ).first()
        if lower_bound is not None:
            partition_options = {
                "column": split_by,
                "lowerBound": lower_bound,
                "upperBound": upper_bound,
                "numPartitions": partitions or spark.sparkContext.defaultParallelism,
            }
    df = spark.read.jdbc(
        url, table, properties={"fetchsize": "10000", **properties}, **partition_options
    )
    return camel_case_columns(df) if camel_case else df


def camel_case_columns(df: DataFrame) -> DataFrame:
    """Rename columns such as `LOGIN_NAME` or `login_name` to `loginName`."""

    def to_camel_case(name: str) -> str:
        first, *rest = name.lower().split("_")
        return first + "".join(word.capitalize() for word in rest)

    return df.toDF(*map(to_camel_case, df.columns))
