"""A two-level index for looking up the captures of a URL with one small range read.

Captures are sorted by a key that starts with the reversed host, and written as lines of key and
JSON in compressed *blocks*. A *shard* is a file of blocks followed by a *block index*, which holds
the first key and byte range of each block. A Parquet table stores the key range of every shard.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, groupby, islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.frames import (
    Arrays,
    Batches,
    map_batches,
    iter_rows,
    rows_to_column_chunks,
)
from threatlens.llm.member_files import MemberReader, new_member_file
from threatlens.llm.texts import concat_ranges
from threatlens.operators.scaling import collect_bounded, join_skewed
from threatlens.sources.files import FileSystem

MAX_SHARDS = 200_000

_SHARD_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)
_URL_PATTERN = (
    r"(?s)^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?(?:[^/?#@]*@)?"
    r"(\[[^\]]*\]|[^/?#:]*)(:[0-9]*)?([^?#]*)\??([^#]*)"
)
_KEY_HOST_PATTERN = r"^(\[[^\]]*\]|[^:)]*)"
_COMPRESSION_LEVEL = 6


def url_key(url: Column | str) -> Column:
    """``https://www.Example.org/a?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``.

    The scheme, user, a leading ``www``, a default port and the fragment go, and the parameters are
    sorted. Spaces and control characters become ``%20``. A null URL has the key of an empty one.
    """
    escaped_url = F.regexp_replace(
        F.trim(F.coalesce(url, F.lit(""))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(escaped_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    labels = F.split(F.regexp_replace(F.lower(host), r"^www[0-9]*\.|\.$", ""), r"\.")
    return F.concat(
        F.array_join(F.reverse(labels), ","),
        F.when(port.isin(":", ":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise("?"),
        F.array_join(F.sort_array(F.split(query, "&")), "&"),
    )


class CaptureIndex:
    """An index stored in the directory ``location``, for captures that conform to ``schema``."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.spark = spark
        self.location = FileSystem(spark, location).qualified(location)
        self.schema = schema

    def write(
        self, captures: DataFrame, block_lines: int = 1000, shard_blocks: int = 4000
    ) -> None:
        """Index ``captures`` by ``url``. The location must not already contain an index."""
        blocks_dir = f"{self.location}/blocks"

        def write_shards(batches: Batches) -> Iterator[Arrays]:
            lines = (line for (line,) in iter_rows(batches))
            blocks = iter(lambda: list(islice(lines, block_lines)), [])
            for first_block in blocks:
                with new_member_file(
                    blocks_dir, ".cdxj.gz", _COMPRESSION_LEVEL
                ) as shard:
                    block_index = []
                    for block in chain([first_block], islice(blocks, shard_blocks - 1)):
                        offset, length = shard.add(_encode_lines(block))
                        block_index.append(f"{_key(block[0])} {offset} {length}")
                    offset, length = shard.add(_encode_lines(block_index))
                yield [_key(first_block[0])], [_key(block[-1])], [shard.name], [
                    offset
                ], [length]

        # Range-partition on the whole line so that the captures of a hot URL can span many tasks.
        line = F.concat_ws(" ", url_key("url"), F.to_json(F.struct("*"))).alias("line")
        sorted_lines = (
            captures.select(line)
            .repartitionByRange("line")
            .sortWithinPartitions("line")
        )
        map_batches(sorted_lines, write_shards, _SHARD_SCHEMA).write.parquet(
            f"{self.location}/shards"
        )

    def find(self, urls: DataFrame, url: str = "url") -> DataFrame:
        """Return the captures whose key matches any of the URLs, each capture once."""
        keys = urls.select(url_key(urls[url]).alias("low")).distinct()
        return self._between(keys.withColumn("high", F.concat("low", F.lit("!"))))

    def find_domains(self, domains: DataFrame, domain: str = "domain") -> DataFrame:
        """Return the captures of the domains and their subdomains on any port, each once."""
        host = F.regexp_extract(url_key(domains[domain]), _KEY_HOST_PATTERN, 0)
        hosts = domains.select(host.alias("host")).distinct()
        depth = F.explode(F.sequence(F.lit(1), F.size(F.split("host", ",")))).alias(
            "depth"
        )
        parents = hosts.select("host", depth).select(
            "host", F.expr("substring_index(host, ',', depth) AS parent")
        )
        covered_hosts = join_skewed(
            parents.filter("parent != host"), hosts.toDF("parent"), "parent"
        )
        root_hosts = hosts.join(covered_hosts.select("host"), "host", "left_anti")
        # In a key, a host is followed by ")" and the path, "," and a subdomain, or ":" and a port.
        ranges_expr = "stack(2, host || ')', host || '-', host || ':', host || ';') AS (low, high)"
        return self._between(root_hosts.selectExpr(ranges_expr), wide=True)

    def _between(self, key_ranges: DataFrame, wide: bool = False) -> DataFrame:
        """Return the captures whose key is in the half-open range ``[low, high)``.

        A few ``wide`` ranges can cover many shards, so they are repartitioned by shard into a fixed
        number of tasks instead of being rebalanced by input size.
        """
        shard_metadata = self.spark.read.schema(_SHARD_SCHEMA).parquet(
            f"{self.location}/shards"
        )
        shard_metadata = collect_bounded(shard_metadata, MAX_SHARDS)
        if shard_metadata is None:
            raise ValueError(f"An index may have at most {MAX_SHARDS} shards.")
        shard_metadata = shard_metadata.sort_by(
            [("first_key", "ascending"), ("last_key", "ascending")]
        )
        shards = self.spark.sparkContext.broadcast(shard_metadata.to_pydict())
        blocks_dir = f"{self.location}/blocks"

        def route_to_shards(batches: Batches) -> Iterator[Arrays]:
            first_keys = shards.value["first_key"]
            last_keys = shards.value["last_key"]
            for batch in filter(len, batches):
                begin = np.array(
                    [bisect_left(last_keys, key) for key in batch["low"].to_pylist()]
                )
                end = np.array(
                    [bisect_left(first_keys, key) for key in batch["high"].to_pylist()]
                )
                repeated = batch.take(np.repeat(np.arange(len(begin)), end - begin))
                yield concat_ranges(begin, end - begin), *repeated.columns

        def iter_matching_captures(batches: Batches) -> Iterator[tuple[str]]:
            with MemberReader(blocks_dir) as reader:
                for shard_id, shard_ranges in groupby(
                    iter_rows(batches), lambda row: row[0]
                ):
                    index_location = (
                        shards.value[name][shard_id]
                        for name in ("file", "offset", "length")
                    )
                    shard = _ShardReader(reader, *index_location)
                    for _, low, high in shard_ranges:
                        yield from (
                            (line.partition(" ")[2],)
                            for line in shard.between(low, high)
                        )

        def search_shards(batches: Batches) -> Iterator[Arrays]:
            return rows_to_column_chunks(iter_matching_captures(batches))

        routed = map_batches(
            key_ranges, route_to_shards, "shard int, low string, high string"
        )
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned = (
            routed.repartition(num_partitions, "shard")
            if wide
            else routed.hint("rebalance", "shard")
        )
        matches = map_batches(
            partitioned.sortWithinPartitions("shard", "low"),
            search_shards,
            "capture string",
        )
        return matches.select(F.inline(F.array(F.from_json("capture", self.schema))))


class _ShardReader:
    """Binary-searches a shard's block index and then its blocks, caching the last block read."""

    def __init__(self, reader: MemberReader, file: str, offset: int, length: int):
        self._reader, self._file = reader, file
        self._directory = self._lines(offset, length)
        self._entry, self._block = None, []

    def between(self, low: str, high: str) -> Iterator[str]:
        # A space sorts before any key character, so lines sort in key order.
        first_block = max(bisect_left(self._directory, low) - 1, 0)
        for entry in self._directory[first_block : bisect_left(self._directory, high)]:
            if entry != self._entry:
                self._entry, self._block = entry, self._lines(
                    *map(int, entry.split(" ")[1:])
                )
            yield from self._block[
                bisect_left(self._block, low) : bisect_left(self._block, high)
            ]

    def _lines(self, offset: int, length: int) -> list[str]:
        return self._reader.read(self._file, offset, length).decode().split("\n")[:-1]


def _encode_lines(lines: list[str]) -> bytes:
    return "\n".join([*lines, ""]).encode()


def _key(line: str) -> str:
    return line.partition(" ")[0]
