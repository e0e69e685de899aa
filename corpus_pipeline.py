"""Build training sequences from raw documents: filter, deduplicate documents and substrings, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing the labels and the benchmark, and
processes the full output of the previous stage. Every stage except the last preserves its input columns.

Columns other than ``doc_id`` and ``text`` pass through regardless of name, with nulls preserved. Null text is treated
as empty, and long text is not truncated. Rows with a null ID sort last, ties on ID are broken by the individual
operators, and duplicate rows remain until the second stage removes them. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    char_length,
    col,
    isnull,
    octet_length,
    size,
    struct,
    when,
)

from clickloom.llm.decontamination import decontaminate
from clickloom.llm.near_dedup import remove_near_duplicates
from clickloom.llm.packing import pack_documents
from clickloom.llm.quality import fit_quality, score_quality
from clickloom.llm.queries import (
    GOOD_FROM,
    read_corpus_table,
    training_labels,
    with_checksums,
)
from clickloom.llm.suffix_dedup import remove_repeated_substrings
from clickloom.sources.scratch import IterationState


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, all documents are kept."""
    model = fit_quality(docs, training_labels(spark, sf_dir, "quality"))
    return (
        score_quality(_with_row_struct(docs), model, keep=["row"])
        .filter(col("score") >= GOOD_FROM)
        .select("row.*")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping the lowest ID in each cluster."""
    return remove_near_duplicates(docs)


def cut_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove characters in 50-byte substrings found in an earlier document, and drop documents that become empty.

    Unaffected text is preserved, even if it is null or empty. ``n_chars`` is recomputed when the text changes.
    """
    passthrough = struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    ).alias("row")
    input_df = docs.select(
        "doc_id", "text", passthrough, isnull("text").alias("missing")
    )
    deduplicated = remove_repeated_substrings(
        input_df, whole_characters=True, keep=["row", "missing"]
    )
    text = when(~col("missing"), col("kept").cast("string"))
    is_unchanged = size("spans") == 0
    overrides = {
        "text": text,
        "n_chars": when(is_unchanged, col("row.n_chars")).otherwise(char_length(text)),
    }
    columns = (
        overrides.get(name, col("row")[name]).alias(name) for name in docs.columns
    )
    return deduplicated.filter(is_unchanged | (octet_length("kept") > 0)).select(
        *columns
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark n-grams cover at least 5% of the words."""
    flagged = decontaminate(
        _with_row_struct(docs),
        read_corpus_table(spark, sf_dir, "benchmark"),
        keep=["row"],
    )
    return flagged.filter("NOT contaminated").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the document chunks with their token IDs."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_substrings", cut_repeated_substrings),
    ("decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoints = IterationState()
    for _, stage in STAGES:
        docs = checkpoints.advance(stage(spark, docs, sf_dir))
    return docs


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all columns in a ``row`` struct to avoid collisions with output columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
