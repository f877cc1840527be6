r"""Batch and streaming readers for landing directories.

Rows land as Parquet files. A raw response may also land as a separate file, named

    <payload_id>_<run_id>_<attempt>_<fetched_at as 20260414T230512>.response

The file contains the body followed by a line with the HTTP status (000 if there was no response),
matching the output of `curl --write-out '\n%{http_code}'`. Spark skips empty files, so the status
line also ensures that responses with an empty body are read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinassay import schemas
from coinassay.sources.parquet import conform_to_schema

_FILE_NAME_PATTERN = r"/(\d+)_(\d+)_(\d+)_(\d{8}T\d{6})\.response$"
_STATUS_LINE_PATTERN = r"\n(\d{3})\n?\z"
_FILE_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_response_files(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read `.response` files under `folder` as payload rows, failing on an invalid file name."""
    reader = spark.readStream if streaming else spark.read
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(pathGlobFilter="*.response", recursiveFileLookup=True)
        .load(folder)
    )
    path = F.col("path")
    content = F.col("content").cast("string")
    status = F.regexp_extract(content, _STATUS_LINE_PATTERN, 1).try_cast("int")
    name_error = F.raise_error(
        F.concat(F.lit("Not the name of a landed response: "), path)
    )

    def extract_name_field(index: int) -> Column:
        validated_path = F.when(path.rlike(_FILE_NAME_PATTERN), path).otherwise(
            name_error
        )
        return F.regexp_extract(validated_path, _FILE_NAME_PATTERN, index)

    responses_df = files_df.select(
        extract_name_field(1).alias("payload_id"),
        extract_name_field(2).alias("run_id"),
        extract_name_field(3).alias("attempt"),
        F.to_timestamp_ntz(extract_name_field(4), F.lit(_FILE_TIMESTAMP_FORMAT)).alias(
            "fetched_at"
        ),
        F.nullifzero(status).alias("http_status"),
        F.regexp_replace(content, _STATUS_LINE_PATTERN, "").alias("body"),
    )
    return conform_to_schema(responses_df, schemas.FEED_PAYLOADS)


def read_landing_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files arriving in `folder` using an explicit schema."""
    return spark.readStream.schema(schema).parquet(folder)
