"""CSV readers and writers that round-trip values losslessly.

Quotes are escaped by doubling, as in RFC 4180. Null is written as an empty field and the empty
string as a pair of quotes.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.sources.schemas import SCHEMAS, TEXT, SchemaError, schema

# Multiline CSV files are not splittable, so cap their size to bound the work per read task.
RECORDS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_MALFORMED = "_malformed"


def write_csv(
    df: DataFrame,
    path: str,
    *partition_by: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write CSV files with headers. Sort order is preserved if the files are read in name order."""
    writer = df.write.options(**_DIALECT, maxRecordsPerFile=records_per_file)
    writer.partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession, path: str, expected_schema: StructType, **options
) -> DataFrame:
    """Read CSV files whose headers must match `expected_schema`.

    By default, a malformed record fails the job.
    """
    # Spark also reads strings equal to `nullValue` as null, so use a random sentinel value.
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    read_options = {**_DIALECT, **strict_options, "nullValue": uuid4().hex, **options}
    return spark.read.schema(expected_schema).options(**read_options).csv(path)


def with_record_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based record number to the output of `read_csv`, across all files in name order."""
    indexed_df = df.withColumns(
        {
            "_file": F.col("_metadata.file_name"),
            "_place": F.monotonically_increasing_id(),
        }
    )
    record_count = F.count("*")
    file_offset = F.sum(record_count).over(Window.orderBy("_file")) - record_count
    # One row per file, so no larger than the file listing that Spark already holds in memory.
    offsets_df = indexed_df.groupBy("_file").agg(file_offset.alias("_earlier"))
    file_row_number = F.row_number().over(Window.partitionBy("_file").orderBy("_place"))
    return indexed_df.join(offsets_df, "_file").select(
        (F.col("_earlier") + file_row_number).alias(output_col), *df.columns
    )


def read_dump(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a source table's CSV dump with its declared schema, plus `problem` and `record`.

    Both added columns are null unless the record has the wrong number of fields or a value that
    cannot be cast to its type. Input columns may be in any order, and extra ones are ignored.
    """
    header = spark.read.options(**_DIALECT, multiLine=True).csv(path).columns
    missing_cols = [
        name for name in SCHEMAS[table].names if name not in map(str.lower, header)
    ]
    if missing_cols:
        raise SchemaError(f"{table}: the header lacks {', '.join(missing_cols)}")

    string_schema = schema(**dict.fromkeys([*header, _MALFORMED], TEXT))
    raw_df = read_csv(
        spark,
        path,
        string_schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_MALFORMED,
    )
    typed_cols = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in SCHEMAS[table]
    }
    parse_error = F.coalesce(
        F.when(F.col(_MALFORMED).isNotNull(), "wrong number of fields"),
        *[
            F.when(
                F.col(field.name).isNotNull() & typed_cols[field.name].isNull(),
                f"bad {field.name}",
            )
            for field in SCHEMAS[table]
            if field.dataType != TEXT
        ],
    )
    corrupt_record = F.when(
        parse_error.isNotNull(), F.coalesce(_MALFORMED, F.to_json(F.struct(*header)))
    )
    return raw_df.select(
        *[column.alias(name) for name, column in typed_cols.items()],
        parse_error.alias("problem"),
        corrupt_record.alias("record"),
    )
