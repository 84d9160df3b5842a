"""Parse JSON lines into typed records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillflow.functions.documents import (
    prevent_inlining,
    parse_json_object,
    cast_fields,
    to_untyped_schema,
)


def with_parsed_json(
    lines: DataFrame, schema: StructType, column: str = "payload"
) -> DataFrame:
    """Parse `column` with `schema` into a `document` column, which is null unless the input is a JSON object."""
    return lines.withColumn(
        "document", prevent_inlining(parse_json_object(col(column), schema))
    )


def decode_records(
    lines: DataFrame, schema: StructType, column: str = "payload"
) -> DataFrame:
    """Replace the JSON string in `column` with the fields of a flat `schema`, dropping non-object rows.

    A missing or malformed field becomes null without affecting the others. Extra fields are ignored.
    """
    document = col("document")
    passthrough_columns = [name for name in lines.columns if name != column]
    parsed = with_parsed_json(lines, to_untyped_schema(schema), column).filter(
        document.isNotNull()
    )
    return parsed.select(*passthrough_columns, *cast_fields(document, schema))
