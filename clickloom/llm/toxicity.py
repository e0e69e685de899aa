"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A lexicon assigns each word a class, and the grammar maps a clause's word classes to weighted insults and threats.
Labelled documents are used to extend the lexicon with more abusive stems and to fit the weight of each term.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    desc,
    explode,
    inline,
    lit,
    log,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    struct,
    substring,
    transform,
    when,
)

from clickloom.llm.arrays import parent_indices_at
from clickloom.llm.corpus import (
    PASSTHROUGH_COL,
    pack_passthrough,
    passthrough_schema,
    map_chunks,
    sanitize_text,
    unpack_passthrough,
    workspace,
)
from clickloom.llm.grammar import (
    ABUSE,
    INTENT,
    NEGATION,
    REPORT,
    TARGET,
    THREAT,
    VIOLENCE,
    WORD,
    Grammar,
)
from clickloom.llm.learning import (
    fit_logistic,
    collect_examples,
    sample_labelled_docs,
    probability,
)
from clickloom.llm.texts import WORD_PATTERN, Texts, Words
from clickloom.operators.joins import join_summary
from clickloom.operators.ranking import top_k

# Predefined cue words for each class, in English, German, French and Spanish. The "t" token comes from "isn't".
CUES = {
    TARGET: "you your yourself yourselves him her them du dich dir euch ihn tu toi vous tú usted ustedes eres",
    NEGATION: "not no never nobody t nicht kein keine niemals nie pas jamais aucun nunca ningún",
    REPORT: "said says called calls wrote told quoted sagte nannte schrieb dit écrit traité dijo llamó escribió",
    INTENT: "will ll shall going gonna should must werde werden vais allons voy vamos",
    VIOLENCE: "kill hurt murder stab shoot strangle punch beat töte töten schlage tuer frapper matar golpear",
}
INSULTS = (
    "idiot idiots moron morons imbecile stupid dumb loser losers scum worthless pathetic bastard jerk "
    "dummkopf trottel abschaum crétin imbécile abruti connard idiota estúpido imbécil gilipollas"
).split()

# Prior log odds: one targeted insult, two untargeted insults or one threat is enough to classify a text as toxic.
PRIOR_INTERCEPT = -4.0
PRIOR_INSULT = 3.0
PRIOR_THREAT = 6.0

# Stems are prefixes of a word with a space appended, so a stem ending in a space only matches the whole word.
STEM_LENGTHS = range(3, 13)

_CLAUSES_TYPE = "array<struct<start: bigint, end: bigint, matches: array<struct<term: int, factor: double>>>>"
_LEAST_RATE_RATIO = 5
_LEAST_EVIDENCE = 10
_WORDS_PER_DOCUMENT = 4
_RIDGE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Abusive ``stems`` and their ``weights``, with the threat weight last. The defaults work without training."""

    stems: tuple[str, ...] = tuple(f"{word} " for word in INSULTS)
    weights: tuple[float, ...] = (PRIOR_INSULT,) * len(INSULTS) + (PRIOR_THREAT,)
    intercept: float = PRIOR_INTERCEPT
    per_log_word: float = 0.0


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, max_stems: int = 300
) -> ToxicityModel:
    """Learn up to ``max_stems`` stems and fit all weights on at most ``max_examples`` labelled documents.

    ``labels`` has columns ``doc_id`` and ``label``. Labels that are null, are not 0 or 1, or match no document are
    skipped, and conflicting labels are averaged. If no valid labels remain, the default model is returned.
    """
    default = ToxicityModel()
    with workspace(docs.sparkSession) as store:
        sample = store(sample_labelled_docs(docs, labels, max_examples))
        learned_stems = [
            stem
            for stem in _select_toxic_stems(sample, max_stems, store)
            if stem not in default.stems
        ]
        stems = (*learned_stems, *default.stems)
        examples = collect_examples(
            unpack_passthrough(_with_clauses(sample, stems, ["label"])), max_examples
        )

    # A stem's weight is its own coefficient plus those of the stems that are its prefixes. Fit these coefficients.
    prefix_matrix = np.eye(len(stems) + 1)
    prefix_matrix[:-1, :-1] = [
        [stem.startswith(prefix) for prefix in stems] for stem in stems
    ]
    features = np.zeros((len(examples), 1 + len(prefix_matrix)))
    features[:, 0] = np.log1p(examples["n_words"].to_numpy())
    for row, clauses in zip(features[:, 1:], examples["clauses"], strict=True):
        for clause in clauses.as_py():
            for match in clause["matches"]:
                row += match["factor"] * prefix_matrix[match["term"]]
    prior = np.concatenate(
        [
            [default.intercept, default.per_log_word],
            np.zeros(len(learned_stems)),
            default.weights,
        ]
    )
    intercept, per_log_word, *coefs = fit_logistic(
        features, examples["label"].to_numpy(), _RIDGE, 0, prior
    ).tolist()
    return ToxicityModel(
        stems, tuple((prefix_matrix @ coefs).tolist()), intercept, per_log_word
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each row's matched ``clauses`` (span and log odds) and a ``score`` from 0 to 1, without a shuffle.

    A clause ends at a full stop, question mark, exclamation mark, semicolon or line break. The score depends only on
    the text, which is never truncated, so duplicate rows get the same score and null ids are allowed. Null or empty
    text has no clauses and is scored from the intercept alone. Empty input returns no rows. Columns not in ``keep``
    are ignored regardless of their names.
    """
    weights = lit(list(model.weights))

    def score_clause(clause: Column) -> Column:
        score = aggregate(
            clause.matches,
            lit(0.0),
            lambda acc, match: acc + weights[match.term] * match.factor,
        )
        return clause.withField("score", score).dropFields("matches")

    rows = _with_clauses(docs, model.stems, keep).withColumn(
        "clauses", transform("clauses", score_clause)
    )
    base_margin = model.intercept + model.per_log_word * log1p("n_words")
    margin = aggregate("clauses", base_margin, lambda acc, clause: acc + clause.score)
    return unpack_passthrough(
        rows.select(PASSTHROUGH_COL, probability(margin).alias("score"), "clauses")
    )


def _select_toxic_stems(
    sample: DataFrame, limit: int, store: Callable[[DataFrame], DataFrame]
) -> list[str]:
    """Return the stems that are significantly overrepresented in toxic documents.

    Each toxic document contributes only its few most discriminative words, so a heavily duplicated document cannot
    fill the lexicon with ordinary vocabulary. Each word contributes its top stem by evidence and by rate ratio.
    """
    distinct_words = array_distinct(
        regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    )
    doc_words = sample.select("doc_id", "label", explode(distinct_words).alias("word"))
    word_counts = store(
        doc_words.groupBy("word").agg(
            F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
        )
    )
    total_toxic, total_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return []
    stem = struct("evidence", "stem")
    best_stems = (
        _score_stems(word_counts, total_toxic, total_clean)
        .groupBy("word")
        .agg(
            F.max(stem).alias("attested"),
            max_by(stem, struct("ratio", "stem")).alias("exclusive"),
        )
    )
    candidates = join_summary(doc_words.filter("label > 0"), best_stems, "word")
    top_words = top_k(
        candidates, ["doc_id"], [desc("attested"), "word"], _WORDS_PER_DOCUMENT, "place"
    )
    selected_stems = top_words.select(inline(array("attested", "exclusive"))).distinct()
    return [
        row.stem
        for row in selected_stems.orderBy(desc("evidence"), "stem")
        .limit(limit)
        .collect()
    ]


def _score_stems(
    word_counts: DataFrame, total_toxic: float, total_clean: float
) -> DataFrame:
    """Return each word's discriminative stems with their log-likelihood ratio (``evidence``) and rate ``ratio``."""
    prefixes = array(
        *(substring(concat("word", lit(" ")), 1, length) for length in STEM_LENGTHS)
    )
    stems = word_counts.withColumn("stem", explode(array_distinct(prefixes)))

    toxic, clean = F.sum("toxic"), F.sum("clean")
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        when(
            observed > 0, observed * log(observed / (pooled_rate * class_total))
        ).otherwise(0)
        for observed, class_total in ((toxic, total_toxic), (clean, total_clean))
    )
    significant_stems = (
        stems.groupBy("stem")
        .agg(
            log_likelihood_ratio.alias("evidence"),
            (toxic / total_toxic * total_clean / (clean + 1)).alias("ratio"),
        )
        .filter(
            (col("evidence") >= _LEAST_EVIDENCE) & (col("ratio") >= _LEAST_RATE_RATIO)
        )
    )
    return join_summary(stems.filter("toxic > 0"), significant_stems, "stem")


def _with_clauses(
    docs: DataFrame, stems: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    rows = docs.select(pack_passthrough(keep), sanitize_text())
    match_chunk = partial(_match_clauses, stems=stems, grammar=Grammar())
    return map_chunks(
        rows,
        match_chunk,
        passthrough_schema(rows, f"n_words bigint, clauses {_CLAUSES_TYPE}"),
    )


def _match_clauses(chunk: pa.Table, stems: Sequence[str], grammar: Grammar) -> list:
    texts = Texts(chunk["text"])
    words = Words(texts)
    classes, terms = (
        column[words.ids] for column in _classify_vocabulary(words.vocabulary, stems)
    )
    boundaries = texts.cuts(rb"[.!?;\n]")
    word_offsets = np.searchsorted(words.starts, boundaries)

    # The grammar can only match clauses that contain an ABUSE or VIOLENCE word.
    candidates = np.unique(
        parent_indices_at(
            word_offsets, np.flatnonzero((classes == ABUSE) | (classes == VIOLENCE))
        )
    )
    clauses_by_doc: list[list[tuple]] = [[] for _ in range(len(texts))]
    for clause_idx, doc_idx in zip(
        candidates,
        parent_indices_at(texts.offsets, boundaries[candidates]),
        strict=True,
    ):
        start, end = word_offsets[clause_idx : clause_idx + 2]
        matches = [
            (len(stems) if kind == THREAT else terms[start + position], factor)
            for position, kind, factor in grammar.matches(classes[start:end].tolist())
        ]
        if matches:
            clauses_by_doc[doc_idx].append(
                (
                    *(boundaries[clause_idx : clause_idx + 2] - texts.offsets[doc_idx]),
                    matches,
                )
            )
    return [chunk[PASSTHROUGH_COL], words.counts, clauses_by_doc]


def _classify_vocabulary(
    vocabulary: pa.Array, stems: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's class and the index of its longest matching abusive stem."""
    vocabulary = vocabulary.cast(pa.string())
    padded = pc.binary_join_element_wise(vocabulary, " ", "")
    terms = np.full(len(vocabulary), -1, np.int32)
    for length in sorted({len(stem) for stem in stems}):
        stem_indices = (
            pc.index_in(pc.utf8_slice_codeunits(padded, 0, length), pa.array(stems))
            .fill_null(-1)
            .to_numpy()
        )
        terms = np.where(stem_indices < 0, terms, stem_indices)
    classes = np.where(terms < 0, WORD, ABUSE).astype(np.int8)
    for word_class, cue_words in CUES.items():
        classes[
            pc.is_in(vocabulary, pa.array(cue_words.split())).to_numpy(
                zero_copy_only=False
            )
        ] = word_class
    return classes, terms
