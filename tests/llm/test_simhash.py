"""SimHash groups against a comparison of all pairs."""

import random

import xxhash

from tapline.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> k & 1 for h in hashes) > len(hashes)) << k for k in range(64))


def components(prints):
    found = list(range(len(prints)))
    for _ in prints:
        for a, one in enumerate(prints):
            for b, other in enumerate(prints):
                if (one ^ other).bit_count() <= 4:
                    found[a] = min(found[a], found[b])
    return found


def test_groups_against_all_pairs(documents):
    rng, texts = random.Random(3), [None, "", " \t\n", "One two", "one TWO", "É é ü", "a b c d e"]
    for group in range(8):
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(300)]
        texts += [" ".join(w if rng.random() > 0.004 else w + "x" for w in base) for _ in range(9)]
    texts.append(" ".join(f"long{k}" for k in range(70_000)))
    prints = [plain_fingerprint(t) for t in texts]
    found = {r.doc_id: r for r in simhash.similar_documents(documents(texts)).collect()}
    assert [found[k].fingerprint % (1 << 64) for k in range(len(texts))] == prints
    expected = components(prints)
    assert [found[k].component_id for k in range(len(texts))] == expected
    assert 8 < len(set(expected)) < len(texts) - 20
    assert simhash.similar_documents(documents([])).count() == 0


def test_rows_without_id_and_repeated_ids(documents):
    rows = [(None, "a b c", "x"), (4, "a b c", "x"), (4, "a b c", "x"), (2, "d e f", "x"), (2, "a b c", "x")]
    found = sorted((tuple(r)[::2] for r in simhash.similar_documents(documents(rows)).collect()), key=str)
    assert found == sorted([(None, None), (4, 2), (4, 2), (2, 2), (2, 2)], key=str)


def test_crowded_cells_cut_finer_lose_no_link(spark):
    rng, prints = random.Random(5), []
    for _ in range(4):
        base = rng.getrandbits(63)
        for _ in range(60):
            near = base
            for bit in rng.sample(range(63), rng.randint(0, 6)):
                near ^= 1 << bit
            prints.append(near)
    prints = sorted(set(prints))
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    component = {p: prints[c] for p, c in zip(prints, components(prints))}
    for crowded in (3, 1000):
        found = {r.node: r.component for r in simhash.linked_fingerprints(table, crowded).collect()}
        assert {p: found.get(p, p) for p in prints} == component


def test_nothing_that_grows_with_the_fingerprints_is_broadcast(spark, monkeypatch, capsys):
    plans, store = {}, simhash.stored

    def explained(df, name):
        capsys.readouterr()
        df.explain()
        plans[name] = capsys.readouterr().out
        return store(df, name)

    monkeypatch.setattr(simhash, "stored", explained)
    table = spark.createDataFrame([(p,) for p in (0, 1, 0b11111, 0b111111111, 1 << 40, 1 << 40 | 1)], "fingerprint bigint")
    # As a stored table its size is known, and small.
    simhash.linked_fingerprints(store(table, "prints")).collect()
    assert "SortMergeJoin" in plans["grid-cells"] and "SortMergeJoin" in plans["rest"]
    # The table of finer grids has a fixed size.
    assert {name: plan.count("BroadcastExchange") for name, plan in plans.items()} == {"grid-cells": 0, "cells": 1, "rest": 0}
