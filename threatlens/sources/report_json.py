"""JSON I/O for reports: a lossless export and a loader for JSON array files."""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.times import ISO_MICROS_FORMAT, parse_report_time
from threatlens.operators.json_records import NUMBER, TEXT, RecordListParser, list_of
from threatlens.operators.scaling import repartition_if_small
from threatlens.schemas import REPORT_SCHEMA, REPORT_FIELDS
from threatlens.sources.files import FileSystem, resolve_arrow_path
from threatlens.sources.json_arrays import SPLIT_BYTES, read_array_files
from threatlens.sources.tables import Table

_JSON_LINES_OPTIONS = {
    "timestampNTZFormat": ISO_MICROS_FORMAT,
    "ignoreNullFields": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "mode": "FAILFAST",
}
_FIELD_TYPES = {
    **dict.fromkeys(REPORT_FIELDS, TEXT),
    "labels": list_of(TEXT),
    "confidence": NUMBER,
}


def get_export_table(spark: SparkSession, root: str) -> Table:
    """Return the report export table under ``root``, stored as JSON Lines so it is splittable."""
    return Table(
        spark,
        root,
        "report_export",
        REPORT_SCHEMA,
        file_format="json",
        options=_JSON_LINES_OPTIONS,
    )


def read_report_files(
    spark: SparkSession, directory: str, split_bytes: int = SPLIT_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Load a directory of files that each contain one JSON array of reports.

    Returns the reports, with ``file_name`` and ``item_no``, and the ``file_name`` and ``content``
    of each malformed file. A field of the wrong type becomes null without invalidating its file.
    Files larger than ``split_bytes`` are split across tasks (see ``read_array_files``). If such a
    file is malformed, it is listed without its content.
    """
    parsed_df = read_array_files(
        spark, directory, RecordListParser(_FIELD_TYPES), split_bytes
    )
    reports = (
        parsed_df.filter("position IS NOT NULL")
        .selectExpr("file_name", "position + 1 AS item_no", "record.*")
        .withColumn("timestamp", parse_report_time(F.col("timestamp")))
    )
    return reports, parsed_df.filter("NOT is_good").select("file_name", "content")


def unpack_files(archive: DataFrame, output_dir: str) -> None:
    """Write each ``file_name`` and ``content`` row as a separate file in a new directory.

    Names are percent-encoded where Spark would misread or skip them; ``url_decode`` restores them.
    Files are written to a temporary path and then renamed, so failed or retried tasks are safe. The
    directory must be on a file system that Arrow supports: local or mounted, HDFS, S3, GCS or Azure.
    """
    fs = FileSystem(archive.sparkSession, output_dir)
    if fs.exists(output_dir):
        raise FileExistsError(f"{output_dir} exists already.")
    fs.make_folder(output_dir)
    output_uri = fs.qualified(output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = resolve_arrow_path(output_uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with arrow_fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                arrow_fs.move(temp_path, f"{root}/{_encode_file_name(name)}")
            yield batch.select(["file_name"])

    repartition_if_small(archive.select("file_name", "content")).mapInArrow(
        write_files, "file_name string"
    ).count()


def _encode_file_name(name: str) -> str:
    encoded = quote(name, safe="").replace("._", ".%5F")
    return f"%{ord(encoded[0]):02X}{encoded[1:]}" if encoded[0] in "._" else encoded
