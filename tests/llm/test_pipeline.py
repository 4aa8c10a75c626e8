import random
from collections import Counter

import pytest

import corpus_pipeline
from meterflow.sources.files import materialize
from tests.llm import brute_force
from tests.llm.corpus import ROWS, SCHEMA, documents, mutate_text, generate_text


@pytest.fixture(scope="module")
def planted() -> dict[int, str]:
    """Return texts to add to the edge-case rows.

    Includes a clean text, an exact and a near duplicate of it, two texts that share a passage, and one with no letters.
    """
    rng = random.Random(5)
    clean = generate_text(rng, 300)
    passage = generate_text(rng, 55)
    overlapping = [
        f"{generate_text(rng, 100)} {passage} {generate_text(rng, 100)}"
        for _ in range(2)
    ]
    return dict(
        enumerate(
            [clean, clean, mutate_text(rng, clean, 2), *overlapping, "?! 42"], 1000
        )
    )


def test_each_stage_processes_previous_stage_output(spark, planted, tmp_path):
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en", "source": "news"}
        for doc_id, text in planted.items()
    ]
    docs, results = documents(spark, ROWS + rows), []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, tmp_path))
        results.append(docs.collect())
        assert len(results) == len(corpus_pipeline.STAGES) or docs.schema == SCHEMA
    filtered, deduped, span_deduped = (
        {row.doc_id: row.text for row in output if row.doc_id in planted}
        for output in results[:3]
    )
    mixed, packed = results[3:]

    assert filtered == {
        doc_id: text for doc_id, text in planted.items() if doc_id != 1005
    }
    assert deduped == {doc_id: planted[doc_id] for doc_id in (1000, 1003, 1004)}
    assert (
        span_deduped | {1004: None} == deduped | {1004: None}
        and len(span_deduped[1004].split()) <= 201
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert Counter(row.doc_id for row in mixed)[1000] > 1

    token_counts = Counter()
    for row in mixed:
        token_counts[row.doc_id] += len(brute_force.token_ids(row.text))
    for row in packed:
        token_counts[row.doc_id] -= row.length
    assert not any(token_counts.values())


def test_pipeline_handles_empty_corpus(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, tmp_path).collect() == []
