"""Raw statement files with a declared schema.

The statement feed has ~190 columns whose names come from the feature
dictionary, so the declared schema is built from that dictionary (one row per
statement column, in file order) plus the three load-metadata columns.
Declaring the schema keeps every reader -- Parquet, CSV or a stream -- from
inferring types from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskpanel.spec import DATE, KEY, METADATA

METADATA_TYPES = {
    "statement_id": T.LongType(),
    "loaded_at": T.TimestampType(),
    "src_file": T.StringType(),
}


def raw_statement_schema(dictionary_rows) -> T.StructType:
    """Declared raw schema from feature-dictionary rows ``(feature, raw_type)`` in file order."""
    fields = []
    for row in dictionary_rows:
        name, raw_type = row[0], row[1]
        dtype = T.StringType() if raw_type == "text" or name in (KEY, DATE) else T.DoubleType()
        fields.append(T.StructField(name, dtype, True))
    for name in METADATA:
        fields.append(T.StructField(name, METADATA_TYPES[name], True))
    return T.StructType(fields)


def schema_from_dictionary(dictionary: DataFrame) -> T.StructType:
    """Collect the (bounded, one row per column) dictionary and build the raw schema.

    The dictionary's row order is the file's column order; ``monotonically_increasing_id``
    is not needed because the table is a single small file read in order.
    """
    rows = dictionary.select("feature", "raw_type").collect()
    return raw_statement_schema([(r["feature"], r["raw_type"]) for r in rows])


def read_raw_statements(spark: SparkSession, path: str | list[str], schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read statement files under one or several folders as one table with the declared schema (Parquet or headed CSV)."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).option("enforceSchema", False).csv(path)
    return reader.parquet(*([path] if isinstance(path, str) else path))
