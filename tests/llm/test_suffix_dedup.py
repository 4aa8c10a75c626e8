import hashlib
import random
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm import queries
from meterflow.llm.suffix_arrays import build_lcp_array, build_suffix_array
from meterflow.llm.suffix_dedup import remove_repeated_spans, repeated_spans
from tests.llm import brute_force
from tests.llm.corpus import TEXTS, make_documents_from_texts, generate_text


def collect_spans_by_id(spans_df) -> dict:
    return {
        row.doc_id: [tuple(span) for span in row.spans] for row in spans_df.collect()
    }


def expected_spans(texts: dict, window: int) -> dict:
    return {
        doc_id: spans
        for doc_id, spans in brute_force.find_repeated_spans(texts, window).items()
        if spans
    }


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 11]), max_size=60
    ),
    st.sampled_from([8, 21, 999]),
)
def test_suffix_array_is_sorted_and_lcp_array_matches_brute_force(parts, depth):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected = [
        len(commonprefix(pair))
        for pair in zip([b"", *prefixes], prefixes, strict=False)
    ]
    assert list(build_lcp_array(data, suffix_array, depth)) == expected


def test_query_matches_brute_force(spark, small_dir, sample_texts):
    expected = []
    for doc_id, spans in brute_force.find_repeated_spans(sample_texts, 100).items():
        size = len(sample_texts[doc_id].encode())
        remaining = b"".join(
            brute_force.split_around_spans(sample_texts[doc_id], spans)
        )
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert sorted(queries.repeated_passages(spark, small_dir).collect()) == expected


def test_removing_repeated_spans_from_edge_case_rows_leaves_valid_utf8(odd_docs):
    expected = {}
    for doc_id, spans in brute_force.find_repeated_spans(TEXTS, 100).items():
        remaining = "".join(
            part.decode(errors="ignore")
            for part in brute_force.split_around_spans(TEXTS[doc_id], spans)
        )
        if remaining or not spans:
            expected[doc_id] = remaining if spans else TEXTS[doc_id]
    deduped_df = remove_repeated_spans(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert sorted(deduped_df.select("doc_id", "text").collect()) == list(
        expected.items()
    )


def test_spans_match_brute_force_with_small_shards_and_skewed_anchors(
    spark, as_on_a_cluster
):
    rng = random.Random(1)
    phrases = [
        generate_text(rng, n_words) for n_words in (2, 5, 8, 9, 12, 13, 14, 20)
    ] + ["ab" * 40, "\0" * 70]
    texts = {
        doc_id: " ".join(rng.choices(phrases, k=rng.randint(0, 9)))
        for doc_id in range(150)
    }
    spans_df = repeated_spans(
        make_documents_from_texts(spark, texts), shard_bytes=300, anchor_segments=8
    )
    assert collect_spans_by_id(spans_df) == expected_spans(texts, 100)


def test_match_requires_full_window_within_one_document(spark):
    texts = [
        "0123456789",
        "abcdefghij",
        "56789abcde",
        "x012345678y",
        "-0123456789abcdefghij-",
        "z" * 11,
    ]
    spans_df = repeated_spans(
        make_documents_from_texts(spark, dict(enumerate(texts, 1))), window=10
    )
    assert collect_spans_by_id(spans_df) == {5: [(1, 21)], 6: [(1, 11)]}


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_spans(no_docs).collect() == []
