"""Brute-force reference implementations of the corpus operators."""

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

from tokenizers import Tokenizer

from meterflow.llm.tokenization import BYTE_BPE, resolve_tokenizer_path

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def find_connected_components(nodes, edges) -> dict[int, int]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def jaccard_classes(
    texts: dict, shingle_words: int, threshold: str
) -> dict[int, tuple[int, int, int]]:
    """Return each document's shingle count, component ID and degree, using an all-pairs comparison."""
    shingle_sets = {}
    min_similarity = Fraction(threshold)
    for doc_id, text in texts.items():
        tokens = split_lowercase_words(text)
        shingle_sets[doc_id] = {
            tuple(tokens[i : i + shingle_words])
            for i in range(max(len(tokens) - shingle_words + 1, 1))
        } - {()}
    edges = [
        (id_a, id_b)
        for id_a, set_a in shingle_sets.items()
        for id_b, set_b in shingle_sets.items()
        if id_a < id_b
        and (overlap := len(set_a & set_b))
        and overlap >= min_similarity * (len(set_a) + len(set_b) - overlap)
    ]
    roots = find_connected_components(shingle_sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return {
        doc_id: (len(shingles), roots[doc_id], degrees[doc_id])
        for doc_id, shingles in shingle_sets.items()
    }


def find_repeated_spans(texts: dict, window: int) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans[doc_id] = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
    return spans


def split_around_spans(text: str | None, spans: list[tuple[int, int]]) -> list[bytes]:
    data = (text or "").encode()
    offsets = [0, *(offset for span in spans for offset in span), None]
    return [
        data[start:end] for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    ]


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(None, BYTE_BPE)))


def token_ids(text: str | None) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def compute_base_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def count_tokens(texts) -> Counter:
    return Counter(
        token for text in texts for token in [*split_lowercase_words(text), None]
    )


def compute_word_unigram_scores(
    texts: dict, token_counts: Counter
) -> dict[int, tuple[int, int, float]]:
    denominator = token_counts.total() + 0.5 * (len(token_counts) + 1)
    scores = {}
    for doc_id, text in texts.items():
        counts = [token_counts[token] for token in [*split_lowercase_words(text), None]]
        scores[doc_id] = (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((count + 0.5) / denominator) for count in counts),
        )
    return scores


def enumerate_segmentations(
    data: bytes, weights: dict[bytes, float]
) -> dict[tuple, float]:
    """Map every segmentation of ``data`` into vocabulary pieces to the product of its piece weights."""
    if not data:
        return {(): 1.0}
    return {
        (data[:length], *rest): weights[data[:length]] * weight
        for length in range(1, len(data) + 1)
        if data[:length] in weights
        for rest, weight in enumerate_segmentations(data[length:], weights).items()
    }
