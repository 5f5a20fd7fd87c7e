"""Replay stored tables through a streaming job for backfills or testing."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.operators.scaling import repartition_if_small
from threatlens.sources.files import FileSystem
from threatlens.streaming.job import StreamJob, read_stream


def replay_as_stream(
    job: StreamJob, tables: Mapping[str, DataFrame], n_batches: int = 3
) -> DataFrame:
    """Stream all rows of ``tables``, one table per job input, and return the job's result.

    Rows are hash-partitioned into files by their first column to simulate the out-of-order
    revisions and late-arriving data of a live feed.
    """
    streams = []
    for table_name, df in tables.items():
        input_path = f"{job.location}/inbox/{table_name}"
        bucket = F.pmod(F.hash(df.columns[0]), F.lit(n_batches))
        repartition_if_small(df).withColumn("lot", bucket).write.parquet(
            input_path, partitionBy="lot"
        )
        n_files = FileSystem(job.spark, input_path).count(f"{input_path}/*/*.parquet")
        streams.append(
            read_stream(
                job.spark, input_path, table_name, math.ceil(n_files / n_batches)
            )
        )
    job.start(*streams).awaitTermination()
    return job.result()
