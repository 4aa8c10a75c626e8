"""Document scoring with a subword unigram model, marginalised over all segmentations (Kudo, 2018).

The pieces and their initial scores come from an existing SentencePiece vocabulary, which is never modified. The scores
are then fitted to the corpus by expectation maximisation (EM). Pieces do not cross whitespace, so a document's lattice
is a chain of word lattices, and training only needs word counts. The same counts provide a word unigram baseline.

Texts are split into words, with A-Z lowercased, and followed by one end-of-document token.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterflow.llm.arrays import Words, chunks, split_words, to_lists
from meterflow.llm.documents import get_document_texts
from meterflow.llm.lattice import Lattice, PieceTrie
from meterflow.llm.lookups import salted_join
from meterflow.llm.runtime import share, working_space
from meterflow.llm.tokenization import resolve_tokenizer_path
from meterflow.sources.files import materialize

SENTENCEPIECE = "piece_bpe_32k.model"

# Words are never empty, so the empty word and the empty piece represent the end of a document.
END = ""
_END_PIECE = 0
_SMOOTHING = 0.5
# Total pseudo-count given to the vocabulary's initial scores.
_PRIOR_COUNT = 1000
_COMMON_WORD_BYTES = 32
# Cost scales with the number of distinct words, and larger chunks have proportionally fewer of them.
_CHUNK_BYTES = 4 << 20


class SubwordModel(NamedTuple):
    """Pieces and their log-probabilities, plus the training token counts (``word``, ``count``) and their totals."""

    trie: Broadcast[PieceTrie]
    log_weights: np.ndarray
    counts: DataFrame
    tokens: int
    distinct_tokens: int


def read_vocabulary(path: str | None = None) -> tuple[list[bytes], np.ndarray]:
    """Return a SentencePiece model's sorted pieces and their probabilities, adding the end token and all single bytes.

    Unigram model scores are log-probabilities. BPE model scores are ranks, which are converted to probabilities using
    Zipf's law. Pieces without a score get the minimum probability.
    """
    model = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(path, SENTENCEPIECE))
    )
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    ranks = np.argsort(np.argsort(-scores, kind="stable"))
    priors = 1 / (ranks + 10) if (scores == scores.round()).all() else np.exp(scores)

    weights = defaultdict(
        float,
        dict.fromkeys(
            [END.encode(), *(bytes([byte]) for byte in range(256))], priors.min()
        ),
    )
    for piece_id, weight in zip(ids, priors, strict=True):
        weights[
            model.id_to_piece(piece_id)
            .replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
            .encode()
        ] += weight
    pieces = sorted(weights)
    return pieces, np.array([weights[piece] for piece in pieces]) / sum(
        weights.values()
    )


def fit_subword_model(
    docs: DataFrame, *, vocabulary_path: str | None = None, passes: int = 2
) -> SubwordModel:
    """Count the words in all documents and fit the piece scores with ``passes`` EM iterations.

    With zero passes or no documents, the initial scores are kept. Null texts are treated as empty, and ids are handled
    as in :func:`~meterflow.llm.documents.deduplicate_by_id`. Word counts stay distributed; each pass collects one value
    per piece to the driver.
    """
    spark = docs.sparkSession
    pieces, prior = read_vocabulary(vocabulary_path)
    trie = share(spark, PieceTrie(pieces))
    with working_space(spark) as persist:
        chunk_counts = get_document_texts(docs).mapInArrow(
            _count_tokens, "word string, count long"
        )
        counts = persist(
            chunk_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        end_token_count = F.sum(F.when(F.col("word") == END, F.col("count")))
        n_tokens, n_distinct_tokens, n_docs = counts.agg(
            F.sum("count"), F.count("*"), end_token_count
        ).first()

        log_weights = np.log(prior)
        for _ in range(passes if n_tokens else 0):
            freqs = (
                _compute_expected_counts(
                    counts.filter(F.col("word") != END), trie, log_weights
                )
                + _PRIOR_COUNT * prior
            )
            freqs[_END_PIECE] += n_docs
            log_weights = np.log(freqs / freqs.sum())
    return SubwordModel(trie, log_weights, counts, n_tokens or 0, n_distinct_tokens)


def score_documents(
    docs: DataFrame, model: SubwordModel, *, common_words: int = 200_000
) -> DataFrame:
    """Score each full text, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the text under the subword model. ``base_score`` is the same under the word
    unigram baseline, with add-0.5 smoothing and a single class for unknown words. ``n_known`` counts the tokens seen in
    training. Counts for at most ``common_words`` short words are broadcast. All other words are joined with their
    counts, so the result is exact. That join is salted because long words can also be frequent.

    A null or empty text consists of just the end token. Any byte sequence can be segmented, so every score is finite.
    Ids are handled as in :func:`~meterflow.llm.documents.deduplicate_by_id`; other columns are ignored. Empty input
    returns an empty result.
    """
    spark = docs.sparkSession
    trie = model.trie
    log_weights = model.log_weights
    short_df = model.counts.filter(F.octet_length("word") <= _COMMON_WORD_BYTES)
    common_bc = share(
        spark,
        short_df.filter(
            F.col("count") > _get_count_at_rank(short_df, common_words)
        ).toArrow(),
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_counts = np.append(common_bc.value["count"].to_numpy(), 0)
        for chunk in chunks(batches, "text", _CHUNK_BYTES):
            tokens = _tokenize(chunk["text"])
            marginals = Lattice(tokens.distinct[:-1], trie.value).log_marginals(
                log_weights
            )
            scores = np.append(marginals, log_weights[_END_PIECE]) / math.log(10)
            counts = common_counts[
                pc.index_in(tokens.distinct, common_bc.value["word"])
                .fill_null(-1)
                .to_numpy()
            ]
            yield _compute_partial_scores(chunk["doc_id"], tokens, scores, counts)

    with working_space(spark) as persist:
        schema = "doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<string>"
        partial_scores = materialize(
            get_document_texts(docs).mapInArrow(score_batches, schema)
        )
        rare_words = partial_scores.select("doc_id", F.explode("rare").alias("word"))
        rare_words = salted_join(rare_words, model.counts, ["word"], spread=["doc_id"])
        # Rare words were initially scored as unknown. Add corrections for those seen in training.
        corrections = rare_words.selectExpr(
            "doc_id", "0", "1", f"log10(1 + count / {_SMOOTHING}D)", "0D"
        )
        log_norm = math.log10(
            (model.tokens + _SMOOTHING * (model.distinct_tokens + 1)) / _SMOOTHING
        )
        return persist(
            partial_scores.drop("rare")
            .union(corrections)
            .groupBy("doc_id")
            .agg(
                F.sum("n_tokens").alias("n_tokens"),
                F.sum("n_known").alias("n_known"),
                (F.sum("log_counts") - F.sum("n_tokens") * log_norm).alias(
                    "base_score"
                ),
                F.sum("score").alias("score"),
            )
        )


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into ASCII-lowercased words and append the end token, which is the last distinct token."""
    words = split_words(pc.ascii_lower(texts))
    return Words(
        pa.concat_arrays([words.distinct, pa.array([END], words.distinct.type)]),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "text", _CHUNK_BYTES):
        tokens = _tokenize(chunk["text"])
        yield pa.record_batch(
            {"word": tokens.distinct, "count": np.bincount(tokens.codes)}
        )


def _compute_expected_counts(
    counts: DataFrame, trie: Broadcast[PieceTrie], log_weights: np.ndarray
) -> np.ndarray:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freqs = np.zeros(len(log_weights))
        for chunk in chunks(batches, "word", 1 << 18):
            freqs += Lattice(chunk["word"], trie.value).expected_uses(
                log_weights, chunk["count"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(freqs), "uses": freqs[freqs > 0]}
        )

    sums = (
        counts.mapInArrow(run_e_step, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), len(log_weights))


def _get_count_at_rank(counts: DataFrame, rank: int) -> int:
    """Return the smallest count exceeded by at most ``rank`` words.

    N tokens have fewer than sqrt(2 N) distinct counts, so the unpartitioned window stays small.
    """
    cumulative_words = F.sum("words").over(Window.orderBy(F.desc("count")))
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .withColumn("rank", cumulative_words)
    )
    return histogram.filter(F.col("rank") > rank).agg(F.max("count")).first()[0] or 0


def _compute_partial_scores(
    doc_ids: pa.Array, tokens: Words, scores: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Aggregate token scores and counts per document, and list the tokens that still need a count lookup."""

    def sum_per_document(per_token: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_token[tokens.codes], tokens.offsets[:-1])

    rare_words = tokens.only(pa.array(counts == 0))
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": np.diff(tokens.offsets),
            "n_known": np.diff(tokens.offsets - rare_words.offsets),
            "log_counts": sum_per_document(np.log10(1 + counts / _SMOOTHING)),
            "score": sum_per_document(scores),
            "rare": to_lists(
                rare_words.distinct.take(rare_words.codes), rare_words.offsets
            ),
        }
    )
