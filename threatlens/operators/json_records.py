"""Explode lists in JSON documents into one typed row per entry, in batches of bounded size.

Spark's built-in parsers keep several copies of a document in memory, and reject duplicate keys and
very long strings. Here each document is sent to Python once, in blocks, and only its entries are
returned.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType

from threatlens.functions.json_scanner import BLOCK_BYTES, JsonScanner, RawNumber


class FieldType(NamedTuple):
    """A field's Arrow type and its converter for parsed values. Incompatible values become null."""

    arrow_type: pa.DataType
    convert: Callable[[object], object]

    def column(self, values: list) -> pa.Array:
        """Build an Arrow array, with a fast path for the common case of plain strings."""
        if self.arrow_type == pa.string():
            try:
                return pa.array(values, self.arrow_type)
            except (pa.ArrowTypeError, UnicodeEncodeError):
                pass
        return pa.array(
            [v if v is None else self.convert(v) for v in values], self.arrow_type
        )


def _text(value: object) -> str | None:
    if value is None:
        return None
    text = value if isinstance(value, str) else _to_canonical_json(value)
    return text if text.isascii() else text.encode(errors="replace").decode()


def _to_canonical_json(value: object) -> str:
    """Serialize to compact JSON with sorted keys, avoiding recursion to support deep nesting."""
    parts, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, dict):
            members = [
                x for key in sorted(value) for x in (b",", key, b":", value[key])
            ]
            stack += reversed([b"{", *members[1:], b"}"])
        elif isinstance(value, list):
            stack += reversed(
                [b"[", *[x for entry in value for x in (b",", entry)][1:], b"]"]
            )
        elif isinstance(value, bytes | RawNumber):
            parts.append(value.decode() if isinstance(value, bytes) else value)
        else:
            parts.append(json.dumps(value, ensure_ascii=False))
    return "".join(parts)


TEXT = FieldType(pa.string(), _text)
NUMBER = FieldType(
    pa.float64(), lambda value: float(value) if isinstance(value, RawNumber) else None
)
BOOLEAN = FieldType(
    pa.bool_(), lambda value: value if isinstance(value, bool) else None
)


def list_of(element_type: FieldType) -> FieldType:
    def convert(value: object) -> list | None:
        return (
            list(map(element_type.convert, value)) if isinstance(value, list) else None
        )

    return FieldType(pa.list_(element_type.arrow_type), convert)


def record_of(fields: Mapping[str, FieldType]) -> FieldType:
    def convert(value: object) -> dict | None:
        if isinstance(value, dict):
            return {
                name: dtype.convert(value.get(name)) for name, dtype in fields.items()
            }
        return None

    return FieldType(
        pa.struct([(name, dtype.arrow_type) for name, dtype in fields.items()]), convert
    )


class _EntryChunk(NamedTuple):
    """A chunk of entries from the document at a batch ``row``, or a placeholder if it has none."""

    row: int
    positions: Iterable[int | None] = (None,)
    entries: list | tuple = (None,)
    bad_document: bytes | None = None


@dataclass(frozen=True)
class RecordListParser:
    """Parser that extracts ``fields`` from each entry of a JSON document's list.

    A valid document is exactly one JSON list of objects. If ``document_type`` is set, it must
    instead be an object with that ``type``, in any key order. Its ``list_field`` may then hold any
    value, and is treated as empty unless it is a list. For duplicate keys, the last value is used.
    """

    fields: Mapping[str, FieldType]
    document_type: str | None = None
    list_field: str = "objects"

    @property
    def record_type(self) -> DataType:
        return from_arrow_type(record_of(self.fields).arrow_type)

    def explode(self, df: DataFrame, column: str) -> DataFrame:
        """Explode the documents in ``column`` (string or UTF-8 binary) into one row per entry.

        Adds ``is_good``, the entry's zero-based ``position`` and its ``record``, which is null if
        the entry is not an object. An empty or invalid document yields one row with a null
        position. Only rows for invalid documents retain the document in ``column``.
        """

        def parse_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = []
            for batch in batches:
                passthrough = batch.drop_columns(["_block", "_is_last"])
                buffer = []
                size = 0
                for row_index, is_last in enumerate(batch["_is_last"].to_pylist()):
                    blocks.append(batch["_block"][row_index].as_py())
                    if not is_last:
                        continue
                    for chunk in self._final_runs(row_index, blocks):
                        buffer.append(chunk)
                        if (size := size + len(blocks[0])) >= BLOCK_BYTES:
                            yield self._rows(passthrough, buffer)
                            buffer, size = [], 0
                    blocks = []
                if buffer:
                    yield self._rows(passthrough, buffer)

        # A document's blocks stay contiguous and in order because no shuffle follows the split.
        content = F.coalesce(F.col(column).cast("binary"), F.lit(b""))
        start = F.col("_start")
        size = F.greatest(F.octet_length(column), F.lit(1))
        flagged = df.withColumn("_is_null", F.isnull(column))
        blocks = (
            flagged.withColumn(column, content)
            .withColumn(
                "_start", F.explode(F.sequence(F.lit(1), size, F.lit(BLOCK_BYTES)))
            )
            .withColumn("_block", F.substring(column, start, BLOCK_BYTES))
            .withColumn("_is_last", start > size - BLOCK_BYTES)
            .drop(column, "_start")
        )
        schema = flagged.drop(column).schema.toNullable().add(column, "binary")
        schema.add("is_good", "boolean").add("position", "integer").add(
            "record", self.record_type
        )
        restored = F.when(
            ~F.col("_is_null"), F.col(column).cast(df.schema[column].dataType)
        )
        entries = blocks.mapInArrow(parse_batches, schema)
        return entries.withColumn(column, restored).drop("_is_null")

    def runs(self, blocks: Iterable[bytes]) -> Iterator[tuple[int, list]]:
        """Yield a document's entries in chunks, each with the index of the key holding its list.

        Raises ``ValueError`` for an invalid document, possibly only after reading all of it.
        """
        scanner = JsonScanner(blocks)
        if self.document_type is None:
            for chunk in scanner.runs():
                if not all(isinstance(entry, dict) for entry in chunk):
                    raise ValueError("An entry of the list is no object.")
                yield 0, chunk
        else:
            actual_type = None
            for key_index, key in enumerate(scanner.keys()):
                if key == self.list_field:
                    yield key_index, []
                if key == self.list_field and scanner.peek() == "[":
                    yield from ((key_index, chunk) for chunk in scanner.runs())
                elif key == "type":
                    actual_type = scanner.value()
                else:
                    scanner.skip()
            if actual_type != self.document_type:
                raise ValueError(f"The document is no {self.document_type}.")
        scanner.take("")

    def records(self, entries: list) -> pa.StructArray:
        null_mask = [not isinstance(entry, dict) for entry in entries]
        objects = [
            {} if is_null else entry for entry, is_null in zip(entries, null_mask)
        ]
        columns = [
            dtype.column([entry.get(name) for entry in objects])
            for name, dtype in self.fields.items()
        ]
        return pa.StructArray.from_arrays(
            columns, list(self.fields), mask=pa.array(null_mask)
        )

    def _final_runs(self, row_index: int, blocks: list[bytes]) -> Iterator[_EntryChunk]:
        """Validate the whole document, then yield its chunks. Large documents are parsed twice."""
        try:
            chunks = list(self.runs(blocks)) if len(blocks) == 1 else None
            last_index = max(
                (key_index for key_index, _ in chunks or self.runs(blocks)),
                default=None,
            )
        except ValueError:
            yield _EntryChunk(row_index, bad_document=b"".join(blocks))
            return
        position = 0
        for key_index, entries in chunks or self.runs(blocks):
            if key_index == last_index and entries:
                yield _EntryChunk(
                    row_index, range(position, position + len(entries)), entries
                )
                position += len(entries)
        if not position:
            yield _EntryChunk(row_index)

    def _rows(
        self, passthrough: pa.RecordBatch, chunks: list[_EntryChunk]
    ) -> pa.RecordBatch:
        chunk_per_entry = [chunk for chunk in chunks for _ in chunk.entries]
        bad_documents = pa.array(
            [chunk.bad_document for chunk in chunk_per_entry], pa.binary()
        )
        positions = [position for chunk in chunks for position in chunk.positions]
        return (
            passthrough.take([chunk.row for chunk in chunk_per_entry])
            .append_column("document", bad_documents)
            .append_column("is_good", bad_documents.is_null())
            .append_column("position", pa.array(positions, pa.int32()))
            .append_column(
                "record", self.records([e for chunk in chunks for e in chunk.entries])
            )
        )
