"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams, counted across all its training text. A document
is split into short segments, each assumed to be monolingual. Expectation-maximisation (EM) estimates each language's
share of the segments, and a language is added to the document's set only if its likelihood gain exceeds a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit

from clickloom.llm.arrays import to_list_array, sizes_to_offsets
from clickloom.llm.corpus import (
    PASSTHROUGH_COL,
    MB,
    pack_passthrough,
    passthrough_schema,
    iter_chunks,
    map_chunks,
    make_table_builder,
    sanitize_text,
    unpack_passthrough,
)

UNDETERMINED = "und"
NGRAM_BYTES = (2, 4)
NGRAM_HASH_BITS = 17
SEGMENT_BYTES = 32

# Adjacent n-grams overlap, so log likelihoods are divided by this factor to count the evidence roughly once.
_OVERLAP = 4
_SMOOTHING, _EM_STEPS = 0.02, 10
_NGRAM_PADDING = b" " * (max(NGRAM_BYTES) - 1)
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_MIXTURE_TYPE = "array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Each language's name, log prior (from its share of the training text) and n-gram log likelihoods."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def fit_languages(docs_df: DataFrame, max_languages: int = 200) -> LanguageModel:
    """Fit an n-gram model on all rows (``text``, ``lang``) with a non-null language. Rows are not deduplicated.

    The model takes 0.5 MB per language and is sent to every task, so exceeding ``max_languages`` raises ValueError.
    """
    labelled_df = docs_df.select(col("lang").cast("string"), sanitize_text()).filter(
        col("lang").isNotNull()
    )
    languages = tuple(
        sorted(
            row.lang
            for row in labelled_df.select("lang").distinct().take(max_languages + 1)
        )
    )
    if len(languages) > max_languages:
        raise ValueError(f"the training text has more than {max_languages} languages")
    if not languages:
        return LanguageModel(
            (UNDETERMINED,), np.zeros(1), np.zeros((1, 2**NGRAM_HASH_BITS), np.float32)
        )

    schema = "cell int, occurrences bigint"
    count_fn = partial(
        _count_ngrams, languages=languages, as_table=make_table_builder(schema)
    )
    sparse_counts = (
        labelled_df.mapInArrow(count_fn, schema)
        .groupBy("cell")
        .agg(F.sum("occurrences"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**NGRAM_HASH_BITS))
    counts.ravel()[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()

    # Smooth towards the mean of all languages so unseen n-grams score the same in low- and high-resource languages.
    totals = counts.sum(axis=1) + 1
    freqs = counts / totals[:, None]
    log_likelihoods = (
        np.log(freqs + _SMOOTHING * (freqs.mean(axis=0) + 2.0**-NGRAM_HASH_BITS))
        / _OVERLAP
    )
    for padding_hashes in _hash_ngrams(pa.array([""]))[0]:
        log_likelihoods[:, padding_hashes] = 0
    return LanguageModel(
        languages, np.log(totals / totals.sum()), log_likelihoods.astype(np.float32)
    )


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    penalty: float = 4.0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Predict each row's ``languages`` with their shares (descending), top language ``lang_pred`` and ``score``.

    Any number of the model's languages may be selected. Each one after the first costs ``penalty`` plus half the log
    of the segment count. The score is the top language's share times its posterior probability relative to the
    unselected languages. No shuffle is required.

    The result depends only on the text, which is never truncated, so duplicate rows get identical results and null
    ids are allowed. Ties are broken by language sort order. Text that is null or has no letters gets ``und`` with
    score 0, as does all text if the model had no training data. Empty input gives empty output. Extra columns not
    listed in ``keep`` are ignored, regardless of their names.
    """
    input_df = docs_df.select(pack_passthrough(keep), sanitize_text())
    is_readable = col("text").rlike(r"\p{L}") & lit(model.languages != (UNDETERMINED,))
    infer_fn = partial(_infer_languages, model=model, penalty=penalty)
    schema = passthrough_schema(input_df, f"score double, languages {_MIXTURE_TYPE}")
    mixtures_df = map_chunks(
        input_df.withColumn("readable", is_readable),
        infer_fn,
        schema,
        chunk_bytes=MB // 2,
    )
    top_language = coalesce(get("languages", 0)["lang"], lit(UNDETERMINED)).alias(
        "lang_pred"
    )
    return unpack_passthrough(
        mixtures_df.select(PASSTHROUGH_COL, top_language, "score", "languages")
    )


def _hash_ngrams(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram hashes at every byte offset (one array per n-gram length) and each document's segment count.

    Documents are space-padded to a whole number of segments. The padding also keeps n-grams from spanning documents.
    """
    values = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    num_segments = [
        -(-(len(_NGRAM_PADDING) + len(value)) // SEGMENT_BYTES) for value in values
    ]
    padded = [
        (_NGRAM_PADDING + value).ljust(count * SEGMENT_BYTES)
        for value, count in zip(values, num_segments, strict=True)
    ]
    data = b"".join([*padded, _NGRAM_PADDING]).translate(_LETTERS_ONLY)
    windows = np.ndarray(len(data) - len(_NGRAM_PADDING), "<u4", data, strides=1).copy()
    hashed = (
        (windows & (256**length - 1)) * 0x9E3779B1 >> (32 - NGRAM_HASH_BITS)
        for length in NGRAM_BYTES
    )
    return [hashes.astype(np.intp) for hashes in hashed], np.array(num_segments)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: Sequence[str], as_table
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for one partition, with one row per observed (language, n-gram hash) pair."""
    counts = defaultdict(lambda: np.zeros(2**NGRAM_HASH_BITS, np.int64))
    for chunk in iter_chunks(batches):
        for language in pc.unique(chunk["lang"]).to_pylist():
            for hashes in _hash_ngrams(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            )[0]:
                counts[languages.index(language)] += np.bincount(
                    hashes, minlength=2**NGRAM_HASH_BITS
                )
    for language, occurrences in counts.items():
        observed = np.flatnonzero(occurrences)
        yield from as_table(
            [observed + (language << NGRAM_HASH_BITS), occurrences[observed]]
        ).to_batches()


def _infer_languages(chunk: pa.Table, model: LanguageModel, penalty: float) -> list:
    """Infer language mixtures and scores. Arrays have one row per language and one column per segment or document."""
    ngram_hashes, num_segments = _hash_ngrams(chunk["text"])
    segment_loglik = np.array(
        [
            sum(row.take(hashes) for hashes in ngram_hashes)
            .reshape(-1, SEGMENT_BYTES)
            .sum(axis=1)
            for row in model.log_likelihoods
        ]
    )
    # Clip from below to bound the influence of any one segment and to prevent underflow in the products.
    segment_loglik = np.maximum(
        segment_loglik - segment_loglik.max(axis=0), -30
    ).astype(np.float64)
    logits = (
        np.add.reduceat(segment_loglik, sizes_to_offsets(num_segments)[:-1], axis=1)
        + model.log_priors[:, None]
    )
    shares = _select_languages(
        np.exp(segment_loglik), num_segments, logits.argmax(axis=0), penalty
    )
    shares *= chunk["readable"].to_numpy()

    order = np.argsort(-shares, axis=0, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=0)
    unselected_logits = np.logaddexp.reduce(
        np.where(shares > 0, -np.inf, logits), axis=0
    )
    top_logits = np.take_along_axis(logits, order[:1], axis=0)[0]
    scores = np.minimum(
        sorted_shares[0]
        * np.exp(top_logits - np.logaddexp(top_logits, unselected_logits)),
        1,
    )

    selected = sorted_shares.T > 0
    entries = [
        pa.array(model.languages).take(order.T[selected]),
        sorted_shares.T[selected],
    ]
    mixtures = to_list_array(
        sizes_to_offsets(selected.sum(axis=1)),
        pa.StructArray.from_arrays(entries, ["lang", "share"]),
    )
    return [chunk[PASSTHROUGH_COL], scores, mixtures]


def _select_languages(
    likelihoods: np.ndarray,
    num_segments: np.ndarray,
    top_language: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return the shares for each document's best language set, by forward selection from its most likely language.

    Languages are added in descending order of their share in the full mixture. The search for a document stops only
    when no larger set can offset its penalty.
    """
    doc_indices = np.arange(len(num_segments))
    cost = penalty + np.log(num_segments) / 2
    full_shares, _ = _fit_mixture_em(
        likelihoods,
        num_segments,
        np.ones((len(likelihoods), len(num_segments))),
        _EM_STEPS,
    )
    upper_bound = _log_likelihood_upper_bound(likelihoods, num_segments, full_shares)
    selected = np.zeros(full_shares.shape, bool)
    selected[top_language, doc_indices] = True
    best_shares, best_objective = _fit_mixture_em(
        likelihoods, num_segments, selected, 0
    )
    for num_added in range(1, len(likelihoods)):
        active = upper_bound - num_added * cost > best_objective
        if not active.any():
            break
        selected[np.where(selected, -1, full_shares).argmax(axis=0), doc_indices] = True
        active_likelihoods = likelihoods.compress(
            np.repeat(active, num_segments), axis=1
        )
        shares, objective = _fit_mixture_em(
            active_likelihoods,
            num_segments[active],
            selected.compress(active, axis=1),
            _EM_STEPS,
        )
        objective -= num_added * cost[active]
        is_better = objective > best_objective[active]
        improved_docs = doc_indices[active][is_better]
        best_shares[:, improved_docs], best_objective[improved_docs] = (
            shares[:, is_better],
            objective[is_better],
        )
    return best_shares


def _log_likelihood_upper_bound(
    likelihoods: np.ndarray, num_segments: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Bound each document's log likelihood over all mixtures (Jensen's inequality). Tight for optimal ``shares``."""
    offsets = sizes_to_offsets(num_segments)[:-1]
    marginal = (likelihoods * np.repeat(shares, num_segments, axis=1)).sum(axis=0)
    gain = (
        np.add.reduceat(likelihoods / marginal, offsets, axis=1).max(axis=0)
        / num_segments
    )
    return np.add.reduceat(np.log(marginal), offsets) + num_segments * np.log(gain)


def _fit_mixture_em(
    likelihoods: np.ndarray,
    num_segments: np.ndarray,
    selected: np.ndarray,
    num_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from uniform shares over each document's ``selected`` languages; return its shares and log likelihood."""
    offsets = sizes_to_offsets(num_segments)[:-1]
    shares = selected / selected.sum(axis=0)
    joint = likelihoods * np.repeat(shares, num_segments, axis=1)
    for _ in range(num_steps):
        shares = (
            np.add.reduceat(joint / joint.sum(axis=0), offsets, axis=1) / num_segments
        )
        joint = likelihoods * np.repeat(shares, num_segments, axis=1)
    return shares, np.add.reduceat(np.log(joint.sum(axis=0)), offsets)
