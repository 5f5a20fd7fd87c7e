"""Entity extraction tests. Texts are synthetic; some use names from the built-in dictionary."""

import pytest
from pyspark.sql import functions as F

from tests import plain_python
from tests.builders import make_df, make_text_df
from tests.support import rows
from threatlens.functions.mentions import group_mentions, summarize_mentions
from threatlens.functions.patterns import IOC_TYPES
from threatlens.operators.annotate import annotate
from threatlens.operators.entities import EntityDictionary, explode_mentions
from threatlens.operators.preprocess import preprocess

NAMES = {
    "threat_actor": [
        "Ghost",
        "ghost",
        "Ghost Bear",
        "Bär",
        "Bear Cub",
        "Kit+v1.2",
        "T",
        "a-b",
    ],
    "malware": ["Ghost Bear Cub", "Ghost", "Ghost", "v1.2", "Evil", "Bob"],
}


@pytest.fixture(scope="module")
def well_known(spark):
    return EntityDictionary.well_known(spark)


def collect_mentions(dictionary, text_df, **kwargs):
    mentions_df = explode_mentions(dictionary.with_mentions(text_df, **kwargs), ["id"])
    return rows(
        mentions_df, "id", "entity_subtype", "start_pos", "end_pos", "entity_value"
    )


def test_mentions_preserve_case_and_use_code_point_offsets(spark, well_known):
    texts = [
        "😀 APT28 apt28 APT280",
        "Conti Ransomware",
        "T1566 T1566.001",
        "b@c.io",
        None,
    ]
    assert collect_mentions(well_known, make_text_df(spark, texts)) == {
        (0, "threat_actor", 2, 7, "APT28"),
        (0, "threat_actor", 8, 13, "apt28"),
        (1, "threat_actor", 0, 5, "Conti"),
        (1, "malware", 0, 16, "Conti Ransomware"),
        (2, "mitre_technique", 0, 5, "T1566 (Phishing)"),
        (2, "mitre_technique", 6, 15, "T1566.001 (Unknown Technique)"),
        (3, "ioc_email", 0, 6, "b@c.io"),
        (3, "ioc_domain", 2, 6, "c.io"),
    }


@pytest.mark.parametrize("inline_limit", [100, 0], ids=["compiled", "joined"])
def test_mentions_match_python_reference(spark, inline_limit):
    texts = plain_python.generate_edge_case_texts()
    entries = [(name, subtype) for subtype, names in NAMES.items() for name in names]
    techniques_df = make_df(spark, "techniques", [("T1566", "Luring")])
    dictionary = EntityDictionary(
        make_df(spark, "entity_names", entries),
        techniques_df,
        inline_limit,
        inline_limit,
    )
    expected = set()
    for text_id, text in enumerate(texts):
        for subtype, names in NAMES.items():
            expected |= {
                (text_id, subtype, *span)
                for span in plain_python.name_spans(text, names)
            }
        for ioc_type, start, end, value in plain_python.ioc_spans(text):
            expected.add((text_id, f"ioc_{ioc_type}", start, end, value))
            if ioc_type == "mitre_technique":
                label = "Luring" if value == "T1566" else "Unknown Technique"
                expected.add((text_id, ioc_type, start, end, f"{value} ({label})"))
    subtypes = [
        *NAMES,
        "mitre_technique",
        *(f"ioc_{ioc_type}" for ioc_type in IOC_TYPES),
    ]
    assert (
        collect_mentions(dictionary, make_text_df(spark, texts), subtypes=subtypes)
        == expected
    )


def test_annotate_and_preprocess_extract_same_iocs(spark, well_known):
    text_df = make_text_df(spark, plain_python.generate_edge_case_texts())
    assert rows(annotate(text_df, well_known).drop("mentions")) == rows(
        preprocess(text_df)
    )


def test_empty_dictionary_matches_no_names(spark):
    empty_dictionary = EntityDictionary(
        make_df(spark, "entity_names", []), make_df(spark, "techniques", [])
    )
    assert collect_mentions(empty_dictionary, make_text_df(spark, ["Turla T1003"])) == {
        (0, "mitre_technique", 6, 11, "T1003 (Unknown Technique)")
    }


def test_offsets_are_correct_with_many_mentions(spark, well_known):
    actual = collect_mentions(well_known, make_text_df(spark, ["😀 Turla" * 30_000]))
    assert actual == {
        (0, "threat_actor", 7 * i + 2, 7 * i + 7, "Turla") for i in range(30_000)
    }


def test_grouping_keeps_empty_groups_and_summary_omits_them(spark, well_known):
    mentions_df = well_known.with_mentions(
        make_text_df(spark, ["Turla, FIN7, Turla and Ryuk"])
    )
    mentions_col = F.col("mentions")
    [(groups, summary)] = mentions_df.select(
        group_mentions(mentions_col), summarize_mentions(mentions_col)
    ).collect()
    group_sizes = {group: len(members) for group, members in groups.items()}
    assert group_sizes == {
        "threat_actors": 3,
        "malware": 1,
        "mitre_techniques": 0,
        "iocs": 0,
    }
    assert summary == {"threat_actors": ["FIN7", "Turla"], "malware": ["Ryuk"]}


@pytest.mark.parametrize(
    "limit", [1_000, 0], ids=["small_dictionary", "large_dictionary"]
)
def test_extraction_supports_structured_streaming(spark, well_known, folder, limit):
    dictionary = EntityDictionary(well_known.names, well_known.techniques, limit, limit)

    def process_batch(batch_df, _):
        dictionary.with_mentions(batch_df).write.parquet(f"{folder}/out")

    text_df = make_text_df(spark, ["Turla at 10.0.0.1"])
    text_df.write.parquet(f"{folder}/in")
    stream_df = spark.readStream.schema(text_df.schema).parquet(f"{folder}/in")
    writer = (
        preprocess(stream_df)
        .writeStream.trigger(availableNow=True)
        .foreachBatch(process_batch)
    )
    writer.start(checkpointLocation=f"{folder}/progress").awaitTermination()
    output_df = spark.read.parquet(f"{folder}/out")
    assert rows(output_df, F.size("mentions"), "ioc_count") == {(2, 1)}
