"""Test that Python workers release freed memory, since they are reused across tasks."""

import pyarrow as pa

from meterflow.llm import arrays


def test_freed_memory_is_released_after_each_batch(monkeypatch):
    events = []
    monkeypatch.setattr(
        arrays, "release_freed_memory", lambda: events.append("released")
    )
    for chunk in arrays.chunks(
        [pa.record_batch({"text": [text]}) for text in ("one", "two")], "text"
    ):
        events.extend(chunk["text"].to_pylist())
        assert pa.default_memory_pool().backend_name == "system"
    assert events == ["one", "released", "two", "released"]
