"""Tables that support append, upsert and replace on top of immutable files.

Each write is an ordinary Spark write to a new directory, followed by a commit that lists the
table's directories, so a failed write leaves the table unchanged and a read is a plain scan. A write
may have a tag, such as a run or micro-batch id. Tagged writes are idempotent: a retry is a no-op
that returns the original row count. Each table assumes a single writer at a time. Keyed tables are
range-partitioned by key; see ``key_ranges``.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threatlens.schemas import TABLE_SCHEMAS
from threatlens.session import cached
from threatlens.sources import key_ranges
from threatlens.sources.commits import Commit, CommitLog, Part
from threatlens.sources.files import FileSystem
from threatlens.sources.key_ranges import FOLDER, RANGE, WRITE


class Table:
    """The table ``name`` under ``root``.

    If the plain Parquet table ``<root>/<name>.parquet`` exists, it is the initial snapshot, read in
    place and never modified. The schema and upsert ``key`` are stored with the table, so only the
    first writer has to specify them. Each part records its maximum ``time_column`` value.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: str | StructType | None = None,
        key: Sequence[str] = (),
        time_column: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = f"{root}/{name}"
        self._schema = schema
        self._standard_schema = TABLE_SCHEMAS.get(name)
        self._key = tuple(key)
        self._time_column = time_column
        self._format = file_format
        self._options = dict(options or {})

    @cached_property
    def schema(self) -> StructType:
        """The explicit schema, falling back to ``TABLE_SCHEMAS`` and then to the stored schema."""
        if declared := self._schema or self._standard_schema:
            return (
                StructType.fromDDL(declared) if isinstance(declared, str) else declared
            )
        if stored_ddl := self._log.latest().schema:
            return StructType.fromDDL(stored_ddl)
        if not self.is_written():
            raise FileNotFoundError(f"There is no table at {self.folder}.")
        return self.spark.read.load(self.current_paths(), self._format).schema

    @property
    def key(self) -> tuple[str, ...]:
        stored_key = self._log.latest().key
        if stored_key and self._key not in ((), stored_key):
            raise ValueError(
                f"{self.folder} has the key {stored_key}, not {self._key}."
            )
        return stored_key or self._key

    def create(self) -> None:
        """Create the table directory if it is missing. A table without parts reads as empty."""
        self._files.make_folder(self.folder)

    def start_from(self, source: "Table") -> None:
        """Initialize as a shallow clone of ``source``, sharing its current files but not its tags."""
        if self.is_written():
            raise FileExistsError(f"There is a table at {self.folder} already.")
        if source.is_written():
            snapshot = source._log.latest()
            parts = [
                part._replace(path=source._absolute(part)) for part in snapshot.parts
            ]
            self._commit(snapshot._replace(number=0), parts, "")

    def is_written(self, tag: str | None = None) -> bool:
        """Return whether the write with this tag has succeeded, or any write if ``tag`` is None."""
        return (
            self._log.latest() != Commit()
            if tag is None
            else bool(self._log.tagged(tag))
        )

    def read(self, before: str | None = None, since: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the write tagged ``before``.

        With ``since``, a timestamp in Spark's string format, return only rows at or after that
        time. Parts that end earlier are pruned.
        """
        parts = self._state(before).parts
        if since is None:
            return self._scan(parts)
        recent_df = self._scan(
            part for part in parts if (part.highest or since) >= since
        )
        return recent_df.filter(
            F.col(self._time_column) >= F.lit(since).cast("timestamp_ntz")
        )

    def written_by(self, tag: str) -> DataFrame:
        """Return the rows passed to the write with this tag, as long as its files are retained."""
        return self._scan((self._log.tagged(tag) or Commit()).added)

    def count_written_by(self, tag: str) -> int:
        """Return the row count recorded for the write with this tag, without reading any data."""
        return (self._log.tagged(tag) or Commit()).n_rows

    def matching(self, df: DataFrame, before: str | None = None) -> DataFrame:
        """Return stored rows whose key appears in ``df``, pruning ranges outside its key bounds."""
        parts = self._state(before).parts
        keys = df.select(*self.key).to(
            StructType([self.schema[name] for name in self.key])
        )
        if not any(
            key_ranges.is_range_partition(self._absolute(part)) for part in parts
        ):
            return self._join_on_key(self._scan(parts), keys.distinct(), "left_semi")
        candidates = self._overlapping(
            parts, key_ranges.compute_key_bounds(keys, self.key)
        )
        return self._join_on_key(candidates.drop(FOLDER), keys.distinct(), "left_semi")

    def append(self, df: DataFrame, tag: str = "", id_column: str | None = None) -> int:
        """Append rows to a table without a key and return the number written.

        ``id_column`` is filled with new ids, all higher than the existing ones. They have gaps so
        that tasks need not coordinate. Existing rows are scanned only if the log has no last id.
        """
        if existing_commit := self._log.tagged(tag):
            return existing_commit.n_rows
        if self.key:
            raise ValueError(f"{self.folder} has a key, so rows have to be upserted.")
        snapshot, last_id = self._log.latest(), None
        stats_column = (
            F.col(self._time_column).cast("string") if self._time_column else None
        )
        if id_column:
            last_id = snapshot.last_id
            stats_column = F.col(id_column)
            if last_id is None:
                last_id = (
                    snapshot.parts and self.read().agg(F.max(id_column)).first()[0] or 0
                )
            df = df.withColumn(
                id_column, F.monotonically_increasing_id() + (last_id + 1)
            )
        new_parts, n_rows = self._save(df, snapshot, stats_column)
        new_parts = new_parts if n_rows else []
        snapshot = snapshot._replace(
            last_id=new_parts[0].highest if new_parts and id_column else last_id
        )
        return self._commit(
            snapshot, [*snapshot.parts, *new_parts], tag, new_parts, n_rows
        )

    def replace(self, df: DataFrame, tag: str = "") -> int:
        """Overwrite the table with ``df``, which may be derived from it. Return the row count."""
        return self._replace(df, self._log.latest()._replace(last_id=None), tag)

    def upsert(self, df: DataFrame, tag: str = "") -> int:
        """Upsert rows by key and return the number upserted.

        Keys in ``df`` must be unique and are compared null-safely. The rows are written as new
        range partitions. Only existing partitions with a matching key are rewritten, minus that key.
        """
        if existing_commit := self._log.tagged(tag):
            return existing_commit.n_rows
        if not self.key:
            raise ValueError(f"{self.folder} has no key to upsert by.")
        snapshot = self._log.latest()
        with cached(self._conform(df)) as batch:
            new_parts, n_rows = self._save(batch, snapshot)
        parts = (
            self._make_way_for(new_parts, snapshot)
            if new_parts and snapshot.parts
            else snapshot.parts
        )
        return self._commit(snapshot, [*parts, *new_parts], tag, new_parts, n_rows)

    def compact(self) -> None:
        """Rewrite the table into well-sized files with non-overlapping key ranges."""
        df = self.read() if self.key else self.read().hint("rebalance")
        self._replace(df, self._log.latest(), "")

    def current_paths(self) -> list[str]:
        """Return the directories in the current snapshot."""
        return [self._absolute(part) for part in self._log.latest().parts]

    def superseded_paths(self) -> list[str]:
        """Return the directories new readers no longer need, for a retention policy to delete."""
        latest_version = self._log.latest().number
        active_paths = set(self.current_paths())
        active_write_dirs = {path.partition(f"/{RANGE}=")[0] for path in active_paths}
        candidates = []
        for write_dir in self._files.glob(f"{self.folder}/{{,{WRITE}=}}[0-9]*"):
            if (
                int(
                    write_dir.rpartition("/")[2].removeprefix(f"{WRITE}=").split(".")[0]
                )
                <= latest_version
            ):
                candidates += (
                    self._files.glob(f"{write_dir}/{RANGE}=*")
                    if write_dir in active_write_dirs
                    else [write_dir]
                )
        return sorted(set(candidates) - active_paths)

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.folder)

    @cached_property
    def _home(self) -> str:
        return self._files.qualified(self.folder)

    @cached_property
    def _log(self) -> CommitLog:
        parquet_path = f"{self._home}.parquet"
        initial_commit = (
            Commit(parts=(Part(parquet_path),))
            if self._files.exists(parquet_path)
            else Commit()
        )
        return CommitLog(self._files, f"{self.folder}/_commits", initial_commit)

    def _absolute(self, part: Part) -> str:
        return part.path if ":/" in part.path else f"{self._home}/{part.path}"

    def _state(self, before: str | None) -> Commit:
        commit = self._log.tagged(before)
        return self._log.at(commit.number - 1) if commit else self._log.latest()

    def _replace(self, df: DataFrame, snapshot: Commit, tag: str) -> int:
        if existing_commit := self._log.tagged(tag):
            return existing_commit.n_rows
        new_parts, n_rows = self._save(df, snapshot)
        return self._commit(snapshot, new_parts, tag, new_parts, n_rows)

    def _make_way_for(self, new_parts: Sequence[Part], snapshot: Commit) -> list[Part]:
        """Return the parts of ``snapshot``, rewritten as needed to drop keys in ``new_parts``."""
        bounds = key_ranges.get_partition_bounds(part.path for part in new_parts)
        candidates = self._overlapping(snapshot.parts, bounds).select(*self.key, FOLDER)
        with cached(
            self._join_on_key(candidates, self._scan(new_parts), "left_semi")
        ) as matched_keys:
            affected_paths = {
                path for (path,) in matched_keys.select(FOLDER).distinct().collect()
            }
            parts = [
                part
                for part in snapshot.parts
                if self._absolute(part) not in affected_paths
            ]
            if affected_paths:
                affected_df = self._scan(map(Part, sorted(affected_paths)))
                parts += self._save(affected_df, snapshot, without=matched_keys)[0]
        return parts

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*[f"`{column}`" for column in self.schema.names]).to(
            self.schema
        )

    def _save(
        self,
        df: DataFrame,
        snapshot: Commit,
        stats_column: Column | None = None,
        without: DataFrame | None = None,
    ) -> tuple[list[Part], int]:
        """Write a directory for the commit after ``snapshot``. Return its parts and row count."""
        dir_name, observation = (
            f"{snapshot.number + 1:08d}.{uuid.uuid4().hex[:8]}",
            Observation(),
        )
        df = self._conform(df)
        key = self.key
        stats_expr = F.max(F.lit(stats_column))
        if key:
            if not (n_rows := df.count()):
                return [], 0
            dir_name, stats_expr = f"{WRITE}={dir_name}", F.collect_set(RANGE)
            df = key_ranges.partition_by_key_range(df, key, n_rows, without)
        observed_df = df.observe(
            observation, F.count(F.lit(1)).alias("n"), stats_expr.alias("noted")
        )
        writer = observed_df.write.format(self._format).options(**self._options)
        writer.partitionBy([RANGE] if key else []).save(f"{self.folder}/{dir_name}")
        metrics = observation.get
        if not key:
            return [Part(dir_name, metrics["noted"])], metrics["n"]
        return [
            Part(f"{dir_name}/{RANGE}={key_range}")
            for key_range in sorted(metrics["noted"])
        ], metrics["n"]

    def _commit(
        self,
        snapshot: Commit,
        parts: Sequence[Part],
        tag: str,
        new_parts: Sequence[Part] = (),
        n_rows: int = 0,
    ) -> int:
        key = snapshot.key or self._key
        table_metadata = {
            "parts": tuple(parts),
            "schema": self.schema.toDDL(),
            "key": key,
        }
        commit_info = {
            "number": snapshot.number + 1,
            "tag": tag,
            "added": tuple(new_parts),
            "n_rows": n_rows,
        }
        self._log.add(snapshot._replace(**table_metadata, **commit_info))
        return n_rows

    def _scan(self, parts: Iterable[Part]) -> DataFrame:
        if not (paths := [self._absolute(part) for part in parts]):
            return self.spark.range(0).select().limit(0).to(self.schema)
        return self.spark.read.load(paths, self._format, self.schema, **self._options)

    def _overlapping(
        self, parts: Iterable[Part], bounds: key_ranges.Bounds
    ) -> DataFrame:
        paths = map(self._absolute, parts)
        options = {"format": self._format, **self._options}
        return key_ranges.read_overlapping_partitions(
            self.spark, paths, self.schema, bounds, **options
        )

    def _join_on_key(
        self, left_df: DataFrame, right_df: DataFrame, how: str
    ) -> DataFrame:
        right_keys = right_df.selectExpr(
            *[f"`{name}` AS `_other_{name}`" for name in self.key]
        )
        join_condition = " AND ".join(
            f"`{name}` <=> `_other_{name}`" for name in self.key
        )
        return left_df.join(right_keys, F.expr(join_condition), how)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table, raising ``FileNotFoundError`` if it does not exist."""
    table = Table(spark, root, name)
    if not table.is_written():
        raise FileNotFoundError(f"There is no table {name!r} in {root}.")
    return table.read()


def overwrite_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` with ``df`` and read it back."""
    table = Table(df.sparkSession, root, name, df.schema.toNullable())
    table.replace(df)
    return table.read()
