"""Reading JSON piece by piece. All documents, the broken ones too, are made up for the tests."""

import json
import subprocess
import sys
import tracemalloc
from itertools import chain, repeat
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.support import rows
from threatlens.operators.json_records import NUMBER, TEXT, RecordListParser

REPORTS = RecordListParser({"id": TEXT, "size": NUMBER})
BUNDLE = RecordListParser({"id": TEXT}, document_type="bundle")

JSON_KEYS = st.sampled_from(["type", "objects", "id", ""])
JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats()
    | st.text()
    | st.just("bundle")
)
JSON_VALUES = st.recursive(
    JSON_SCALARS, lambda inner: st.lists(inner) | st.dictionaries(JSON_KEYS, inner)
)


def split_into_blocks(document, size):
    return (document[start : start + size] for start in range(0, len(document), size))


def parse_entries_with_scanner(parser, blocks):
    try:
        batches = list(parser.runs(blocks))
    except ValueError:
        return None
    return [
        entry
        for list_index, batch in batches
        for entry in batch
        if list_index == batches[-1][0]
    ]


def parse_entries_with_json(parser, document):
    try:
        parsed = json.loads(
            document.decode(), parse_int=str, parse_float=str, parse_constant=int
        )
    except ValueError:
        return None
    if parser is REPORTS:
        return (
            parsed
            if isinstance(parsed, list) and set(map(type, parsed)) <= {dict}
            else None
        )
    if not isinstance(parsed, dict) or parsed.get("type") != "bundle":
        return None
    return parsed["objects"] if isinstance(parsed.get("objects"), list) else []


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.tuples(JSON_KEYS, JSON_VALUES), max_size=4),
    st.integers(1, 9),
    st.randoms(),
)
def test_incremental_parsing_matches_json_loads(members, block_size, rng):
    def serialize(value):
        return json.dumps(
            value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )

    entries = [{key: value} for key, value in members]
    members = rng.sample(
        [*members, ("type", "bundle"), ("objects", entries)], len(members) + 2
    )
    bundle = (
        "{"
        + ",".join(f"{serialize(key)} :{serialize(value)}" for key, value in members)
        + "} "
    )
    for parser, payload in (
        (REPORTS, serialize(entries).encode()),
        (BUNDLE, bundle.encode()),
    ):
        offset = rng.randrange(len(payload))
        extra_byte = rng.choice([b",", b'"', b"]", b"}", b"1", b"\\", b"\xc3"])
        head, tail = payload[:offset], payload[offset:]
        for document in (
            payload,
            payload + extra_byte,
            head,
            head + tail[1:],
            head + extra_byte + tail,
        ):
            actual = parse_entries_with_scanner(
                parser, split_into_blocks(document, block_size)
            )
            assert actual == parse_entries_with_json(parser, document)


def test_peak_memory_scales_with_entry_size_not_document_size():
    entry = json.dumps({"id": "x" * 100_000}).encode() + b","
    blocks = chain([b'{"objects": ['], repeat(entry, 1_000), [b'1], "type": "bundle"}'])
    tracemalloc.start()
    try:
        assert sum(len(batch) for _, batch in BUNDLE.runs(blocks)) == 1_001
        assert tracemalloc.get_traced_memory()[1] < 5_000_000
    finally:
        tracemalloc.stop()


def test_parser_fails_fast_on_syntax_error():
    with pytest.raises(ValueError, match="Expecting value"):
        list(REPORTS.runs(chain([b'[{"id": oops}'], repeat(b', {"id": 1}'))))


def test_explode_handles_edge_case_values_and_documents(spark):
    deep, too_deep = ("[" * depth + "]" * depth for depth in (900, 200_000))
    bodies = [
        '[{"id": 1.50, "size": 2}, {"id": "\\ud800", "size": "2"},'
        ' {"id": {"b": true, "a": [null]}}]',
        f'[{{"id": {deep}}}]',
        f'[{{"id": {too_deep}}}]',
        "[]",
        None,
    ]
    exploded_df = REPORTS.explode(
        make_df(spark, "n int, body string", enumerate(bodies)), "body"
    )
    assert rows(exploded_df) == {
        (0, None, True, 0, ("1.50", 2.0)),
        (0, None, True, 1, ("?", None)),
        (0, None, True, 2, ('{"a":[null],"b":true}', None)),
        (1, None, True, 0, (deep, None)),
        (2, bodies[2], False, None, None),
        (3, None, True, None, None),
        (4, None, False, None, None),
    }
    body_only_df = REPORTS.explode(make_df(spark, "body string", zip(bodies)), "body")
    assert body_only_df.count() == 7


SMALL_HEAP_JOB = """
import json, sys
from threatlens.operators.stix import bundle_entries
from threatlens.session import build_session
from threatlens.sources.report_json import read_report_files

folder = sys.argv[1]
heap = {"spark.master": "local[2]", "spark.driver.memory": "1800m"}
spark = build_session({**heap, "spark.checkpoint.dir": f"{folder}/shared"})
reports, bad_files = read_report_files(spark, f"{folder}/reports")
bodies = spark.read.parquet(f"{folder}/bundles")
entries = bundle_entries(bodies.selectExpr("1 AS fetch_id", "NULL AS fetched_at", "body"))
print(json.dumps([
    reports.selectExpr("count_if(item_no = report_id + 1)", "sum(length(text))").first(),
    bad_files.collect(),
    entries.selectExpr(
        "count_if(position = object_id)", "sum(length(name))", "collect_list(length(bad_body))"
    ).first(),
]))
"""


def test_loads_140_mb_documents_with_1800_mb_heap(tmp_path):
    long_text = "x" * 100_000
    reports = json.dumps(
        [{"report_id": str(n), "text": long_text} for n in range(1_400)]
    )
    objects = reports.replace('"report_id"', '"id": "twice", "id"').replace(
        '"text"', '"name"'
    )
    bundle = f'{{"type": "error", "objects": [{{}}], "objects": {objects}, "type": "bundle"}}'
    for subdir in ("reports", "bundles"):
        (tmp_path / subdir).mkdir()
    for name, end in {"whole": None, "cut": -1}.items():
        (tmp_path / "reports" / f"{name}.json").write_text(reports[:end])
        pq.write_table(pa.table({"body": [bundle[:end]]}), tmp_path / "bundles" / name)

    command = [sys.executable, "-c", SMALL_HEAP_JOB, str(tmp_path)]
    result = subprocess.run(
        command, capture_output=True, cwd=Path(__file__).parents[1], timeout=600
    )
    assert result.returncode == 0, result.stderr.decode()[-3_000:]
    assert json.loads(result.stdout.splitlines()[-1]) == [
        [1_400, 140_000_000],
        [["cut.json", None]],
        [1_400, 140_000_000, [len(bundle) - 1]],
    ]
