import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm import queries
from meterflow.llm.lattice import Lattice, PieceTrie
from meterflow.llm.lm_scoring import fit_subword_model, read_vocabulary, score_documents
from tests.llm import brute_force
from tests.llm.corpus import TEXTS, make_documents_from_texts


def assert_base_scores(rows, texts: dict, counts: Counter) -> None:
    expected = brute_force.compute_word_unigram_scores(texts, counts)
    assert sorted(row.doc_id for row in rows) == sorted(expected)
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected[row.doc_id], rel=1e-10
        )
        assert -math.inf < row.score < 0


def test_lattice_sums_over_all_segmentations():
    pieces = [
        b"",
        b" ",
        b"a",
        b"b",
        b" a",
        b"ab",
        b"aba",
        b"bab",
        b" abab",
        b"\xc3",
        b"\xa9",
        "é".encode(),
    ]
    weights = dict(
        zip(
            pieces,
            np.random.default_rng(0).dirichlet(np.ones(len(pieces))),
            strict=True,
        )
    )
    counts = {"ababab": 3, "a": 1, "bébab": 2}
    marginals, piece_counts = [], Counter()
    for word, count in counts.items():
        paths = brute_force.enumerate_segmentations(f" {word}".encode(), weights)
        marginals.append(sum(paths.values()))
        for path, weight in paths.items():
            for piece in path:
                piece_counts[piece] += count * weight / marginals[-1]

    lattice = Lattice(pa.array(list(counts)), PieceTrie(pieces))
    log_weights = np.log(list(weights.values()))
    assert lattice.log_marginals(log_weights) == pytest.approx(np.log(marginals))
    assert lattice.expected_uses(
        log_weights, np.array([*counts.values()])
    ) == pytest.approx([piece_counts[p] for p in pieces])


def test_edge_case_scores_match_brute_force_with_few_common_words(odd_docs):
    model = fit_subword_model(odd_docs.filter("doc_id % 2 = 0"))
    rows = score_documents(odd_docs, model, common_words=20).collect()
    assert_base_scores(
        rows,
        TEXTS,
        brute_force.count_tokens(
            text for doc_id, text in TEXTS.items() if doc_id % 2 == 0
        ),
    )
    assert np.exp(model.log_weights).sum() == pytest.approx(1)

    weights = dict(zip(read_vocabulary()[0], np.exp(model.log_weights), strict=True))
    word_probs = [
        sum(brute_force.enumerate_segmentations(word, weights).values())
        for word in (b" one", b" two")
    ]
    scores = {TEXTS[row.doc_id]: row.score for row in rows}
    assert scores["one two"] == pytest.approx(
        math.log10(math.prod(word_probs) * weights[b""])
    )
    assert scores[None] == scores[""] == pytest.approx(math.log10(weights[b""]))


def test_query_fits_on_training_split_and_outperforms_untrained_model(
    spark, small_dir, sample_texts, no_docs
):
    rows = queries.document_likelihoods(spark, small_dir).collect()
    held_out = {
        doc_id: text
        for doc_id, text in sample_texts.items()
        if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = brute_force.count_tokens(
        text for doc_id, text in sample_texts.items() if doc_id not in held_out
    )
    assert_base_scores(rows, sample_texts, counts)
    assert all(
        (row.held_out, row.train_tokens) == (row.doc_id in held_out, counts.total())
        for row in rows
    )

    untrained_rows = score_documents(
        make_documents_from_texts(spark, held_out), fit_subword_model(no_docs)
    ).collect()
    assert_base_scores(untrained_rows, held_out, Counter())
    assert sum(row.score for row in rows if row.held_out) > 0.8 * sum(
        row.score for row in untrained_rows
    )


def test_empty_input_returns_no_scores(no_docs):
    assert score_documents(no_docs, fit_subword_model(no_docs)).collect() == []
