"""Tests for shuffle volume and per-task load on skewed data, where a third of the rows are similar."""

from __future__ import annotations

import pytest

from clickloom.llm.decontamination import decontaminate
from clickloom.llm.line_dedup import remove_repeated_units
from clickloom.llm.near_dedup import near_duplicate_classes
from clickloom.llm.packing import pack_documents
from clickloom.llm.suffix_dedup import remove_repeated_substrings
from clickloom.sources.frames import create_small_df
from clickloom.sources.scratch import materialize
from tests.events import ExecutionStats, recorded
from tests.llm.support import generate_prose
from tests.support import configured

GROUP_SIZE = 2000

# Disable auto-broadcast joins and partition coalescing, and lower the skew thresholds to suit the small dataset.
SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus of three equal groups: exact duplicates, near duplicates and documents sharing one line."""
    duplicate_text = generate_prose(1, 60)
    base_text = generate_prose(2, 60)
    shared_line = generate_prose(3, 12)
    texts = [
        text
        for seed in range(GROUP_SIZE)
        for text in (
            duplicate_text,
            f"{base_text} v{seed}",
            f"{shared_line}\n{generate_prose(10 + seed, 48)}",
        )
    ]
    return materialize(
        create_small_df(
            spark, enumerate(texts), "doc_id bigint, text string"
        ).repartition(8)
    )


def measure_execution(spark, build_df) -> ExecutionStats:
    with configured(spark, SMALL_CLUSTER_CONF), recorded(spark) as stats:
        build_df().write.format("noop").mode("append").save()
    return stats


def test_decontamination_does_not_shuffle_documents(spark, corpus):
    benchmark = create_small_df(
        spark, [(1, generate_prose(1, 60))], "item_id bigint, text string"
    )
    assert (
        measure_execution(spark, lambda: decontaminate(corpus, benchmark)).shuffled_rows
        < 50
    )


@pytest.mark.parametrize(
    ("operator", "shard_bytes"),
    [(remove_repeated_substrings, 150_000), (pack_documents, 18_750)],
)
def test_documents_are_shuffled_once_and_evenly(spark, corpus, operator, shard_bytes):
    stats = measure_execution(spark, lambda: operator(corpus, shard_bytes=shard_bytes))
    assert 3 * GROUP_SIZE <= stats.shuffled_rows < 5 * GROUP_SIZE
    assert stats.largest_shuffle_read < 0.75 * GROUP_SIZE


def test_heavily_duplicated_row_does_not_cause_shard_skew(spark, corpus):
    # Null IDs rank last, so each of these rows loses the text shared with document 0 and keeps the rest.
    duplicates_df = create_small_df(
        spark,
        GROUP_SIZE * [(None, f"{generate_prose(1, 60)}#{generate_prose(4, 12)}")],
        "doc_id bigint, text string",
    )
    docs = materialize(corpus.union(duplicates_df.repartition(8)))
    with configured(
        spark, SMALL_CLUSTER_CONF | {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    ), recorded(spark) as stats:
        result = materialize(remove_repeated_substrings(docs, shard_bytes=75_000))
    assert stats.largest_shuffle_read < GROUP_SIZE
    text_counts_df = (
        result.filter("doc_id IS NULL").groupBy(result["kept"].cast("string")).count()
    )
    assert (dict(text_counts_df.collect()), result.count()) == (
        {f"#{generate_prose(4, 12)}": GROUP_SIZE},
        4 * GROUP_SIZE,
    )


def test_frequent_line_does_not_cause_task_skew(spark, corpus):
    assert (
        measure_execution(
            spark, lambda: remove_repeated_units(corpus, sentences=False)
        ).largest_shuffle_read
        < GROUP_SIZE / 2
    )


def test_duplicate_groups_are_not_expanded_into_pairs(spark, corpus):
    with configured(spark, SMALL_CLUSTER_CONF), recorded(spark) as stats:
        classes = near_duplicate_classes(corpus)
    assert dict(classes.groupBy("class_size").count().collect()) == {
        GROUP_SIZE: 2 * GROUP_SIZE,
        1: GROUP_SIZE,
    }
    assert stats.shuffled_rows < 100 * 3 * GROUP_SIZE < GROUP_SIZE**2 / 4
