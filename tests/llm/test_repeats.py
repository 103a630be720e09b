"""Periodic runs against a search over all periods."""

import random

import pytest

from tapline.llm import repeats


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for k in range(len(words) - period + 1):
            if k == len(words) - period or words[k] != words[k + period]:
                if k + period - start >= max(24, 3 * period):
                    found.setdefault((start, k + period), period)
                start = k + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looped_text(rng):
    words = []
    while len(words) < rng.randint(0, 500):
        unit = [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 7, 8, 16, 31, 40, 90]))]
        words += (unit * rng.randint(1, 9))[:rng.randint(1, 300)] + [rng.choice("xyzé")] * rng.randint(0, 1)
    return "\t".join(words)


@pytest.mark.parametrize("tile_words", [64, 1 << 15])
def test_runs_against_all_periods(documents, tile_words):
    rng = random.Random(tile_words)
    texts = [None, "", " \n", "a", "a " * 24, "a " * 23, *(looped_text(rng) for _ in range(150))]
    found = {r.doc_id: r for r in repeats.collapse_repeats(documents(texts + texts[6:7]), tile_words).collect()}
    assert len(found) == len(texts) + 1
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        assert [(r.start, r.length, r.period) for r in found[k]._runs] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found[k]._collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert sum(bool(r._runs) for r in found.values()) > 50


def test_no_documents(documents):
    found = repeats.collapse_repeats(documents([]))
    assert found.columns == ["doc_id", "text", "source", "score", "_runs", "_collapsed"] and found.count() == 0
