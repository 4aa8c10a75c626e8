import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterflow.llm.simhash import count_near_duplicates, fingerprint_documents
from tests.llm import brute_force
from tests.llm.corpus import (
    TEXTS,
    mutate_text,
    make_documents_from_texts,
    generate_text,
)
from tests.support import get_physical_plan


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_reference_simhash(spark, odd_docs):
    term_counts = {
        doc_id: Counter(brute_force.words((text or "").lower()))
        for doc_id, text in TEXTS.items()
    }
    vocabulary = spark.createDataFrame(
        [(term,) for term in set().union(*term_counts.values())], "term string"
    )
    hashes = dict(vocabulary.select("term", F.xxhash64("term")).collect())

    def compute_bit(counts: Counter, bit: int) -> bool:
        return (
            sum(
                min(n, 2) * min(len(term), 12) * (hashes[term] >> bit & 1 or -1)
                for term, n in counts.items()
            )
            > 0
        )

    fingerprints = fingerprint_documents(odd_docs)
    expected = [
        (doc_id, sum(compute_bit(counts, bit) << bit for bit in range(64)))
        for doc_id, counts in term_counts.items()
    ]
    assert sorted(
        (doc_id, bits % 2**64) for doc_id, bits in fingerprints.collect()
    ) == sorted(expected)
    assert "Python" not in get_physical_plan(fingerprints)


def test_small_edits_give_small_hamming_distance(spark):
    rng = random.Random(0)
    text = generate_text(rng, 1000)
    docs = make_documents_from_texts(
        spark, {0: text, 1: mutate_text(rng, text, 2), 2: generate_text(rng, 1000)}
    )
    fingerprints = dict(fingerprint_documents(docs).collect())
    assert (
        distance(fingerprints[0], fingerprints[1]) <= 3
        and distance(fingerprints[0], fingerprints[2]) >= 16
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"radius": 5, "key_blocks": 1, "page_size": 7}],
    ids=["default", "paged"],
)
def test_finds_all_fingerprints_within_hamming_radius(spark, options):
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(4)]
    for _ in range(300):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    rows = [*enumerate(value - 2**63 for value in values), (-1, None)]
    fingerprints = spark.createDataFrame(rows, "doc_id long, fingerprint long")

    radius = options.get("radius", 3)
    neighbours = [
        [
            other_id
            for other_id, bits in enumerate(values)
            if distance(value, bits) <= radius
        ]
        for value in values
    ]
    expected = [
        (-1, 0, -1),
        *((doc_id, len(ids) - 1, min(ids)) for doc_id, ids in enumerate(neighbours)),
    ]
    assert (
        sorted(
            count_near_duplicates(fingerprints, **options).drop("fingerprint").collect()
        )
        == expected
    )


def test_empty_input_returns_no_neighbours(no_docs):
    assert count_near_duplicates(fingerprint_documents(no_docs)).collect() == []
