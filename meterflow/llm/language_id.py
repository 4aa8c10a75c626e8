"""Word-level language identification with support for code-switched text.

Documents have only one label each, so the conditional random field (CRF) is trained on synthetic sequences that
concatenate passages in different languages. From these it learns both the features of each language and how rarely the
language changes. A document is assigned the language with the highest expected word count.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.arrays import (
    Words,
    chunk_bounds,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    release_freed_memory,
    split_words,
    to_lists,
)
from meterflow.llm.crf import Crf, train_crf
from meterflow.llm.runtime import share
from meterflow.sources.files import scratch_table

UNDETERMINED = "und"

_PASSAGES_PER_STEP = 120
_PASSAGES_PER_SEQUENCE = 3
_PASSAGE_WORDS = 30


class LanguageModel(NamedTuple):
    """The learned languages and the broadcast CRF, which uses one megabyte per language on the executors."""

    languages: list[str]
    field: Broadcast[Crf]


def fit_language_model(
    labelled: DataFrame,
    *,
    sample_docs: int = 1000,
    sample_chars: int = 3000,
    steps: int = 80,
    seed: int = 0
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with no label or no letters.

    The sample is bounded: at most ``sample_docs`` distinct texts, selected by hash from all rows and round-robin across
    languages, each limited to a passage of ``sample_chars`` characters. If there are no usable rows, the model has no
    languages and labels every text as undetermined.
    """
    sample = _sample_training_texts(labelled, sample_docs, sample_chars, seed)
    words = _extract_alphabetic_words(sample["text"].combine_chunks())
    has_words = np.diff(words.offsets) > 0
    languages, labels = np.unique(
        sample["lang"].to_numpy()[has_words], return_inverse=True
    )
    words = words._replace(offsets=np.unique(words.offsets))

    rng = np.random.default_rng(seed)
    batches = (
        _build_code_switched_sequences(words, labels, rng)
        for _ in range(steps if len(languages) > 1 else 0)
    )
    crf = train_crf(batches, len(languages))
    return LanguageModel(list(languages), share(labelled.sparkSession, crf))


def detect_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of ``lang_pred`` and ``score``, the expected fraction of the text's words in that language.

    Every word containing a letter is scored, regardless of text length. Texts that are null or have no letters are
    undetermined, with a score of 0. Ties go to the first language in alphabetical order.
    """
    names = pa.array([UNDETERMINED, *model.languages])

    @F.arrow_udf("lang_pred string, score double")
    def detect(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(names)))
        for start, end in chunk_bounds(texts):
            words, marginals = _predict_word_marginals(texts[start:end], model)
            rows = parent_indices(words.offsets)
            counts = np.maximum(np.diff(words.offsets), 1)
            for lang_idx, probs in enumerate(marginals.T, 1):
                scores[start:end, lang_idx] = (
                    np.bincount(rows, probs, end - start) / counts
                )
        release_freed_memory()
        predictions = [names.take(scores.argmax(axis=1)), scores.max(axis=1).round(5)]
        return pa.StructArray.from_arrays(predictions, ["lang_pred", "score"])

    return detect(text)


def label_words(text: Column, model: LanguageModel) -> Column:
    """Return the normalised ``word``, most likely ``lang`` and ``score`` as a struct for each word with a letter."""
    names = pa.array([UNDETERMINED, *model.languages])

    def label_chunk(texts: pa.Array) -> pa.Array:
        words, marginals = _predict_word_marginals(texts, model)
        scores = np.pad(marginals.astype(float), [(0, 0), (1, 0)])
        predictions = [
            words.distinct.take(words.codes),
            names.take(scores.argmax(axis=1)),
            scores.max(axis=1),
        ]
        return to_lists(
            pa.StructArray.from_arrays(predictions, ["word", "lang", "score"]),
            words.offsets,
        )

    @F.arrow_udf("array<struct<word string, lang string, score double>>")
    def label(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [label_chunk(texts[start:end]) for start, end in chunk_bounds(texts)]
        )

    return label(text)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    wanted: list[str] | None = None,
    min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` (default: any) with a score of at least ``min_score``.

    Rows are filtered on ``text`` alone and returned unchanged, so null or duplicate ids and other columns have no
    effect. Texts that are null or have no letters are dropped. If the model has no languages, all other texts are kept.
    Empty input returns an empty result.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = detect_language(F.col("text"), model)
    is_wanted = prediction["lang_pred"].isin(
        model.languages if wanted is None else wanted
    )
    return docs.filter(F.when(is_wanted, prediction["score"]) >= min_score)


def _sample_training_texts(
    labelled: DataFrame, sample_docs: int, sample_chars: int, seed: int
) -> pa.Table:
    """Sample by minimum hash from a fixed number of buckets per language, shuffling only the selected texts."""
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    usable = usable.select("lang", "text", F.xxhash64(F.lit(seed), "text").alias("lot"))
    sampled = (
        usable.groupBy("lang", F.pmod("lot", F.lit(2 * sample_docs)).alias("urn"))
        .agg(F.min("lot").alias("lot"))
        .withColumn(
            "turn", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .orderBy("turn", "lang")
        .limit(sample_docs)
    )
    start = (
        F.pmod("lot", F.greatest(F.length("text") - sample_chars + 1, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    with scratch_table(sampled) as sample_keys:
        passages = usable.join(F.broadcast(sample_keys), ["lang", "lot"], "left_semi")
        passages = passages.withColumn(
            "text", F.substring("text", start, sample_chars)
        ).distinct()
        return passages.toArrow().sort_by([("lot", "ascending"), ("lang", "ascending")])


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    words = split_words(texts)
    letters = pc.utf8_lower(
        pc.replace_substring_regex(words.distinct, r"[^\pL\pM]+", "")
    )
    return words._replace(distinct=letters).only(
        pc.match_substring_regex(letters, r"\pL")
    )


def _predict_word_marginals(
    texts: pa.Array, model: LanguageModel
) -> tuple[Words, np.ndarray]:
    words = _extract_alphabetic_words(texts)
    if not len(words.codes) or not model.languages:
        return words, np.zeros((len(words.codes), len(model.languages)))
    return words, model.field.value.marginals(words)


def _build_code_switched_sequences(
    words: Words, labels: np.ndarray, rng: np.random.Generator
) -> tuple[Words, np.ndarray]:
    """Concatenate random passages into code-switched sequences, giving each word the label of its source text."""
    text_idx = rng.integers(len(labels), size=_PASSAGES_PER_STEP)
    word_counts = np.diff(words.offsets)[text_idx]
    lengths = np.minimum(
        rng.integers(_PASSAGE_WORDS, size=len(text_idx)) + 1, word_counts
    )
    sampled = words.codes[
        concat_ranges(
            words.offsets[text_idx] + rng.integers(word_counts - lengths + 1), lengths
        )
    ]
    distinct, codes = np.unique(sampled, return_inverse=True)
    sequences = Words(
        words.distinct.take(distinct),
        codes,
        lengths_to_offsets(lengths)[::_PASSAGES_PER_SEQUENCE],
    )
    return sequences, np.repeat(labels[text_idx], lengths)
