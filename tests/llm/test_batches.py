import time

import pyarrow as pa

from tallymill.llm import batches


def test_stalled_consumer_triggers_bounded_read_ahead(monkeypatch):
    monkeypatch.setattr(batches, "STALL_SECONDS", 0.001)
    batches_read = []
    source = (batches_read.append(number) or number for number in range(50))
    results = batches.without_stalls(
        lambda numbers: (-number for number in numbers), source
    )
    assert next(results) == 0
    time.sleep(0.5)
    assert len(batches_read) == 1 + batches.MAX_BATCHES_AHEAD
    assert list(results) == [-number for number in range(1, 50)]


def test_splits_words_on_ascii_whitespace_only():
    texts = pa.array(["", " a\x0bb\x1cc  a ", "\n", "é\xa0"])
    distinct_words, word_indices, offsets = batches.split_words(texts)
    assert distinct_words.take(word_indices).to_pylist() == [
        "a",
        "b\x1cc",
        "a",
        "é\xa0",
    ]
    assert offsets.tolist() == [0, 0, 3, 3, 4]
