"""Text quality classifier: a sparse ensemble of interpretable rules over language-independent statistics."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from clickloom.llm.arrays import (
    sizes_to_parent_indices,
    segmented_reduce,
    run_start_mask,
)
from clickloom.llm.corpus import (
    PASSTHROUGH_COL,
    pack_passthrough,
    passthrough_schema,
    map_chunks,
    sanitize_text,
    unpack_passthrough,
)
from clickloom.llm.learning import collect_examples, sample_labelled_docs
from clickloom.llm.rules import RuleEnsemble, fit_rules
from clickloom.llm.texts import Texts, Words

# ASCII character classes to count.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "full_stops": ".",
    "commas": ",;",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
}

# Ratio features available to the rules, as (numerator, denominator) count columns.
RATIOS = {
    **{
        f"{char_class}_per_byte": (char_class, "n_bytes")
        for char_class in CHARACTER_CLASSES
    },
    "word_length": ("word_bytes", "n_words"),
    "word_byte_share": ("word_bytes", "n_bytes"),
    "short_word_share": ("short_words", "n_words"),
    "distinct_word_share": ("distinct_words", "n_words"),
    "top_word_share": ("top_word", "n_words"),
    "echoed_word_share": ("echoed_words", "n_words"),
    "distinct_pair_share": ("distinct_pairs", "n_words"),
}
STATISTICS = ("n_words", *RATIOS)

_WORD_COUNTS = (
    "n_words",
    "word_bytes",
    "short_words",
    "distinct_words",
    "top_word",
    "echoed_words",
    "distinct_pairs",
)
_SHORT_WORD_BYTES = 3


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    trees: int = 40,
    depth: int = 3,
    lasso: float = 1.0,
) -> RuleEnsemble:
    """Train a classifier to predict label 1 from up to ``max_examples`` rows of ``labels`` (``doc_id``, ``label``).

    Labels that are null, are not 0 or 1, or have no matching document are skipped. Conflicting labels are averaged.
    If no labels remain, the model has no rules and always scores 0.5. Printing the model shows its rules.
    """
    sample = sample_labelled_docs(docs, labels, max_examples)
    examples = collect_examples(
        unpack_passthrough(_with_statistics(sample, ["label"])), max_examples
    )
    features = {name: examples[name].to_numpy() for name in STATISTICS}
    return fit_rules(features, examples["label"].to_numpy(), trees, depth, lasso)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``score``, the probability (0 to 1) that its text is high quality, without a shuffle.

    The score depends only on the full, untruncated text, so duplicate rows get the same score and null ids are allowed.
    Null or empty text is scored with all statistics set to 0, and empty input gives empty output. Columns not listed in
    ``keep`` are ignored, regardless of their names.
    """
    return unpack_passthrough(
        _with_statistics(docs, keep).select(
            PASSTHROUGH_COL, model.score().alias("score")
        )
    )


def _with_statistics(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    df = docs.select(pack_passthrough(keep), sanitize_text())
    counts_schema = ", ".join(
        f"{name} bigint" for name in ("n_bytes", *CHARACTER_CLASSES, *_WORD_COUNTS)
    )
    ratios = (
        (col(numerator) / greatest(denominator, lit(1))).alias(name)
        for name, (numerator, denominator) in RATIOS.items()
    )
    return map_chunks(
        df, _compute_text_counts, passthrough_schema(df, counts_schema)
    ).select(PASSTHROUGH_COL, "n_words", *ratios)


def _compute_text_counts(chunk: pa.Table) -> list:
    texts = Texts(chunk["text"])
    char_counts = []
    for class_chars in CHARACTER_CLASSES.values():
        class_mask = texts.data.translate(
            bytes(chr(byte) in class_chars for byte in range(256))
        )
        char_counts.append(
            np.diff(
                np.searchsorted(
                    np.flatnonzero(np.frombuffer(class_mask, bool)), texts.offsets
                )
            )
        )
    word_counts = _compute_word_counts(Words(texts))
    return [
        chunk[PASSTHROUGH_COL],
        texts.sizes,
        *char_counts,
        *(word_counts[name] for name in _WORD_COUNTS),
    ]


def _compute_word_counts(words: Words) -> dict[str, np.ndarray]:
    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return segmented_reduce(np.add, values, words.offsets)

    doc_idx = sizes_to_parent_indices(words.counts)
    lengths = words.ends - words.starts
    vocab_size = len(words.vocabulary) + 1
    doc_word_keys = doc_idx * vocab_size + words.ids
    prev_word_ids = np.where(
        run_start_mask(doc_idx), vocab_size - 1, np.roll(words.ids, 1)
    )
    # The keys sort by document index first, so each word stays within its document's offsets.
    is_run_start = run_start_mask(np.sort(doc_word_keys))
    run_starts = np.flatnonzero(is_run_start)
    term_frequencies = np.diff(run_starts, append=len(is_run_start))
    return {
        "n_words": words.counts,
        "word_bytes": sum_per_doc(lengths),
        "short_words": sum_per_doc(lengths <= _SHORT_WORD_BYTES),
        "distinct_words": sum_per_doc(is_run_start),
        "top_word": segmented_reduce(
            np.maximum, term_frequencies, np.searchsorted(run_starts, words.offsets)
        ),
        "echoed_words": sum_per_doc(prev_word_ids == words.ids),
        "distinct_pairs": sum_per_doc(
            run_start_mask(np.sort(doc_word_keys * vocab_size + prev_word_ids))
        ),
    }
