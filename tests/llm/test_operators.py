"""Each corpus operator against plain Python on small made-up texts, odd rows included."""

import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapline.llm import (fingerprints, license_scan, mixing, near_dedup, packing, personal_data, quality, sharding, token_files,
                         tokens, toxicity)
from tapline.llm.license_texts import LICENSE_TEXTS
from tapline.llm.subset_sum import best_subset
from tapline.llm.text_arrays import text_slices
from tapline.llm.tokens import encoder, tokenizer_path

WORD = re.compile("[^\x20\x09-\x0D]+")


def prose(seed, words):
    """Random made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


ODD = [None, "", " \n\t ", "one", "one", "é ü ñ", "a  b\n\n c\td", "<|endoftext|> don't_1\x1cx \x85 z", "same line\nsame line\nsame line", prose(1, 30), prose(1, 30)]


@pytest.fixture(scope="module")
def whole_texts():
    """Ids of whole texts, straight from a tokenizer loaded anew."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


def test_encoder_equals_whole_text_encoding(whole_texts):
    texts = [*ODD, "word, word. word*** (word) l'eau 3,5 x²y", "ΑΒΓ дом 中文 字", prose(2, 300)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder(tokenizer_path()).encode(texts)] == [whole_texts(t)[:-1].tolist() for t in texts]


def test_encoder_parts_never_cut_through_a_token(whole_texts):
    # Made-up texts of everything that the split pattern tells apart.
    rng = random.Random(4)
    pieces = [" ", " ", "\n", "\t", "\r", "a", "Word", "é", "ß", "'s", "'", "'ll", ",", ".", "23", "\u0301", "中", "ع", "\x1c", "\x00", "²", "don't", "😀"]
    for more in ([], ["\xa0", "\x85", "\u2003", "\u3000"]):
        texts = ["".join(rng.choices(pieces + more, k=rng.randint(0, 25))) for _ in range(2000)]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder(tokenizer_path()).encode(texts)] == [whole_texts(t)[:-1].tolist() for t in texts]
    text = b"Two words,\n\n  then more.x"
    starts = tokens.part_starts(np.frombuffer(text + b"y z", np.uint8), np.array([0, len(text), len(text) + 3])).tolist()
    assert [(text + b"y z")[a:b] for a, b in zip(starts, starts[1:])] == [b"Two", b" words", b",", b"\n\n ", b" then", b" more", b".x", b"y", b" z"]


def test_encoder_forgets_words_out_of_use(whole_texts, monkeypatch):
    monkeypatch.setattr(tokens, "GENERATION_BYTES", 20_000)
    small = tokens.Encoder(tokenizer_path())
    for k in range(40):
        text = prose(k % 9, 40) + " " + prose(k, 20)
        assert np.frombuffer(small.encode([text])[0], "<u4").tolist() == whole_texts(text)[:-1].tolist()
        assert small.bytes <= 20_000 and len(small.known) + len(small.older) < 300


def test_token_file_round_trip(spark, documents, whole_texts, tmp_path):
    texts = [*ODD, prose(3, 5000)]
    token_files.write_token_file(documents(texts), f"{tmp_path}/tokens")
    start = 0
    for row, text in zip(token_files.read_token_file(spark, f"{tmp_path}/tokens").orderBy("doc_id").collect(), texts):
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(whole_texts(text)), whole_texts(text).tobytes())
        start += row.n_tokens
    assert [r.doc_id for r in token_files.read_token_file(spark, f"{tmp_path}/tokens", [4]).collect()] == [4]


def test_packing_places_every_token_once(documents, whole_texts):
    texts = [*ODD, prose(3, 2000), *(prose(k, k) for k in range(40, 200))]
    pieces = packing.pack_documents(documents(texts), capacity=256).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(own.ids) == whole_texts(texts[doc_id]).tobytes()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 256
    assert set(pieces.doc_id) == set(range(len(texts)))


@pytest.mark.parametrize("seed", range(20))
def test_best_subset_against_all_sums(seed):
    rng = random.Random(seed)
    items, capacity = [rng.randint(1, 30) for _ in range(10)], rng.randint(1, 120)
    sums = {0}
    for item in items:
        sums |= {s + item for s in sums}
    chosen = best_subset(Counter(items), capacity)
    assert chosen <= Counter(items)
    assert sum(s * n for s, n in chosen.items()) == max(s for s in sums if s <= capacity)


def test_quality_statistics_against_plain_counts():
    texts = [*ODD, "## a b c d e f a b c d e | x", "p q r s t p q r s t p q r s t"]
    found = np.concatenate([quality.rule_statistics(part) for part in text_slices(pa.array(texts))])
    for row, text in zip(found, texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        assert row[:5].tolist() == [len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again)]


def test_quality_forest_rejects_what_is_unlike_the_good_rows(spark, documents):
    good, junk = [prose(k, 60) for k in range(300)], [" | ".join(prose(k, 40).split()).upper() + "!!" for k in range(900, 930)]
    docs = documents([*good, *junk, *ODD])
    labels = spark.createDataFrame([(k, int(k < 300)) for k in range(330)] + [(5, None)], "doc_id bigint, quality int")
    judged = quality.judge_documents(docs, labels)
    assert judged.columns == [*docs.columns, "_quality"]
    kept = {r.doc_id for r in judged.where("_quality.kept").collect()}
    assert len(kept & set(range(300))) >= 295 and not kept & set(range(300, 330))
    assert judged.count() == 330 + len(ODD)
    assert quality.judge_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_quality_forest_learns_from_every_labelled_row(spark):
    # Made up: usual texts, and 30 of another kind that is good too.  These have the ids that come last by hash.
    words = [f"word{'abcdefgh'[k % 8]}{k}" for k in range(60)]
    ids = [r.id for r in spark.range(12_000).orderBy(F.xxhash64("id")).collect()]
    texts = [(k, " ".join(words[k % 7:40 + k % 13])) for k in ids[:-30]] + [(k, " ".join(words).upper()) for k in ids[-30:]]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    judged = quality.judge_documents(docs, docs.selectExpr("doc_id", "1 as quality"))
    assert judged.where("_quality.kept").count() == len(texts)


def test_near_duplicates_against_all_pairs(documents):
    rng, texts = random.Random(5), list(ODD)
    for group in range(6):
        base = prose(100 + group, 80).split()
        for _ in range(8):
            edited = [w if rng.random() > 0.03 else "zz" + w for w in base]
            texts.append(" ".join(edited).upper() if rng.random() < 0.3 else " ".join(edited))
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k:k + 2]) for k in range(len(words) - 1)} or ({tuple(words)} if words else set()))
    component = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and 100 * len(one & other) >= 80 * len(one | other):
                    component[a] = min(component[a], component[b])
    found = {r.doc_id: r for r in near_dedup.near_duplicates(documents(texts), words=2).collect()}
    assert [found[k].component_id for k in range(len(texts))] == component
    assert [found[k].n_shingles for k in range(len(texts))] == list(map(len, sets))
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(40, 30)], "a bigint, b bigint")
    assert {tuple(r) for r in near_dedup.connected_components(links).collect()} == {(k, 0) for k in range(21)} | {(30, 30), (40, 30)}


def test_sharding_moves_rows_only_to_the_new_shard(documents):
    docs = documents([*ODD, *map(str, range(500)), (None, "no id", None), (7, "again", "b")])
    placed = sharding.shard_documents(docs, dict.fromkeys(range(4), 1.0), dict.fromkeys(range(5), 1.0)).toPandas()
    assert len(placed) == docs.count()
    assert ((placed["shard"] == placed.grown_shard) | (placed.grown_shard == 4)).all()
    for _, own in placed.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert placed.text_crc32[placed.doc_id == 5].item() == zlib.crc32("é ü ñ".encode())


def test_mix_meets_its_targets(documents):
    rows = [(k, prose(k, 5 + k % 37), "abcd"[k % 7 % 4]) for k in range(400)] + [(400 + k, t, None) for k, t in enumerate(ODD)]
    mixed = mixing.mix_sources(documents(rows)).toPandas()
    assert len(mixed) == len(rows) and mixed.copies.between(0, 2).all()
    taken = (mixed["size"] * mixed.copies).groupby(mixed.target).sum()
    assert (abs(taken - taken.index) <= 5).all()
    again = mixing.mix_sources(documents(rows).repartition(3)).toPandas()
    assert mixed.sort_values("doc_id").copies.tolist() == again.sort_values("doc_id").copies.tolist()


def test_mix_takes_long_and_short_documents_alike():
    counts = Counter(range(1000, 2000))
    budget = sum(counts) // 2
    one, other = (mixing.fit_budget(counts, budget, seed) for seed in (1, 2))
    for taken in (one, other):
        assert taken <= counts and sum(size * n for size, n in taken.items()) == budget
        assert abs(np.mean(list(taken)) - np.mean(list(counts))) < 50
    assert one != other


def test_toxicity_on_held_out_texts(spark, documents):
    # Made-up words stand for insults.
    rude = ["grumbleweed", "fopdoodle", "muckspout"]
    texts = [prose(k, 40) + (f" {rude[k % 3]}, {prose(k + 9000, 5)}" if k % 4 == 0 else "") for k in range(600)]
    docs = documents([*texts, *ODD])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id bigint, toxic int"))
    scores = {r.doc_id: r.score for r in docs.drop("score").withColumn("score", toxicity.toxicity_score(model, "text")).collect()}
    # Words share buckets now and then, so a few texts may be misjudged.
    assert sum((scores[k] >= toxicity.TOXIC_FROM) == (k % 4 == 0) for k in range(400, 600)) >= 197
    assert all(0 <= score <= 1 for score in scores.values()) and len(scores) == 600 + len(ODD)


def test_personal_data_rules_and_discovery(documents):
    # Made-up addresses and numbers; the cards pass their check digit.
    cards = ["4539578763621486", "4716461583322103", "4485275742308327", "4929123456781230"]
    cards = [c[:15] + next(d for d in "0123456789" if personal_data.passes("card", c[:15] + d)) for c in cards]
    apart = [f"word{chr(97 + k)} {c} and +1 (555) 010-000{k} then" for k, c in enumerate(cards)]
    texts = [*apart, f"é me@mail.example.com 10.0.0.1 999.1.1.1 +1 (555) 010-0009 {cards[0]}", *ODD]
    found = {r.doc_id: r for r in personal_data.personal_data(documents(texts)).collect()}
    cut = lambda k, spans: [(personal_data.KINDS[s.kind], texts[k][s.start:s.end]) for s in spans]
    assert cut(0, found[0].found) == [("card", cards[0]), ("phone", "+1 (555) 010-0000")]
    assert cut(4, found[4].found) == [("email", "me@mail.example.com"), ("ip", "10.0.0.1")]
    assert cut(4, found[4].spans) == [("email", "me@mail.example.com"), ("ip", "10.0.0.1"), ("card", cards[0]), ("phone", "+1 (555) 010-0009")]
    assert not any(found[5 + k].spans for k in range(len(ODD)))
    redacted = {r.doc_id: r.text for r in personal_data.redact_documents(documents(texts)).collect()}
    assert redacted[4] == "é <email> <ip> 999.1.1.1 <phone> <card>" and redacted[5] is None


def test_personal_data_rules_against_plain_patterns():
    rng = random.Random(4)
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for _ in range(3000):
        text = "".join(rng.choices(["a", "@", "b.c", "-", " ", "é", "+1", "12", "255.1", ".", "4539 5787"], k=rng.randint(0, 25)))
        assert personal_data.rule_spans(text) == [(k, *m.span()) for k, kind in enumerate(personal_data.KINDS) for m in re.finditer(plain[kind], text) if personal_data.passes(kind, m[0])]


@pytest.mark.parametrize("unit", ["漢", "a", "1", "a1", "a@", "1.", "+1", "@ "])
def test_personal_data_in_a_million_characters_without_end(unit):
    text = unit * (10 ** 6 // len(unit))
    begun = time.process_time()
    personal_data.rule_spans(text), personal_data.instances(text), personal_data.slots(text)
    assert time.process_time() - begun < 20


def test_personal_data_of_other_forms_in_strong_contexts(documents):
    # Made-up addresses and numbers.
    seeds = [f"x call +1 (555) 010-000{k} or mail me{k}@mail.example.com from host 10.0.0.{k} now" for k in range(8)]
    others = ["x call (555) 010-1234 12 times", "x call (555) 010-4321 today", "x mail zoé@example.com, ok", "x host 2001:db8::17 is up"]
    texts = [*seeds, *others, "x sold (555) 010-1234 pieces", "x call 12 people"]
    redacted = {r.doc_id: r.text for r in personal_data.redact_documents(documents(texts)).collect()}
    assert [redacted[k] for k in range(8, 14)] == ["x call <phone> 12 times", "x call <phone> today", "x mail <email>, ok", "x host <ip> is up", *texts[12:]]


def test_personal_data_in_many_groups_beside_another_number(documents):
    # Made-up numbers.
    texts = [*(f"word{chr(97 + k)} +33 1 23 45 67 8{k} then" for k in range(4)), "or +33 1 23 45 67 89 75001 Paris"]
    redacted = {r.doc_id: r.text for r in personal_data.redact_documents(documents(texts)).collect()}
    assert redacted[4] == "or <phone> 75001 Paris"


def test_fingerprints_follow_the_text(documents):
    texts = [*ODD, *(prose(k, 400) for k in range(20))]
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(documents(texts)).withColumns(
        {"edited": fingerprints.likeness("fingerprint", "edited_fingerprint"), "next": fingerprints.likeness("fingerprint", "next_fingerprint")}).collect()}
    assert len(found) == len(texts) and found[3].fingerprint == found[4].fingerprint and found[9].fingerprint == found[10].fingerprint
    assert all(found[k].edited > found[k].next for k in range(12, len(texts)))
    assert np.mean([found[k].edited for k in range(12, len(texts))]) > 0.4 and np.mean([found[k].next for k in range(12, len(texts))]) < 0.15
    assert found[0].next_fingerprint == found[len(texts) - 1].fingerprint
    assert fingerprints.fingerprint_documents(documents([])).count() == 0


def test_license_scan_finds_verbatim_and_reflowed_notices(documents):
    names = sorted(LICENSE_TEXTS)
    texts = [f"{prose(k, 50)}\n{LICENSE_TEXTS[name]}\n{prose(k + 99, 50)}" for k, name in enumerate(names)]
    texts += [t.upper().replace(" ", "\n") for t in texts]
    found = {(r.doc_id, r.license) for r in license_scan.scan_licenses(documents([*texts, *ODD]), LICENSE_TEXTS).collect()}
    assert {(k, names[k % len(names)]) for k in range(len(texts))} <= found
    assert max(k for k, _ in found) < len(texts)


def test_license_scan_tells_versions_apart(documents):
    texts = [f"This work is licensed under the GNU General Public License, version {k}." for k in (2, 3)]
    found = license_scan.scan_licenses(documents(texts), LICENSE_TEXTS).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "GPL-2.0"), (1, "GPL-3.0")]


def test_license_scan_knows_the_usual_notices(documents):
    notices = {
        "This project is licensed under the MIT License.": "MIT", "Licensed under CC BY 4.0.": "CC-BY-4.0", "SPDX-License-Identifier: MIT": "MIT",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "// SPDX-License-Identifier: LGPL-3.0-or-later": "LGPL-3.0", "Licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
        "Dedicated to the public under CC0 1.0 Universal.": "CC0-1.0", "Released under GNU General Public License version 3": "GPL-3.0",
        "Available as CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0", "Distributed under the Boost Software License": "BSL-1.0", "License: MIT": "MIT",
        "Licensed under Apache License, Version 2.0.": "Apache-2.0"}
    found = license_scan.scan_licenses(documents([*notices, "permit license identifier", *ODD]), LICENSE_TEXTS).collect()
    assert {(r.doc_id, r.license.split()[0]) for r in found} == set(enumerate(notices.values()))


def test_license_scan_equals_plain_containment(documents):
    def shingles(text):
        words = [w for w in re.split(r"[\s!-/:-@\[-`{-~]+", text.lower()) if w]
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or {tuple(words)}

    rng, texts = random.Random(8), []
    long = {name: text for name, text in LICENSE_TEXTS.items() if len(shingles(text)) >= license_scan.COVERS_WINDOW}
    # Made-up copies of license passages with some of their words changed, cut off or followed by others.
    for text in sorted(long.values()):
        for share in (0, 0.02, 0.05, 0.1):
            changed = [prose(len(texts), 1) if rng.random() < share else w for w in text.split()]
            texts.append(" ".join([prose(rng.random(), rng.randint(0, 9)), *changed, prose(rng.random(), rng.randint(0, 9))]))
        texts.append(text[:len(text) // 2])
    want = set()
    for k, text in enumerate(texts):
        has = shingles(text)
        for name, template in long.items():
            parts = shingles(template)
            if len(parts & has) / len(parts) >= (1 if len(parts) <= license_scan.WHOLE_UP_TO else license_scan.CONTAINED):
                want.add((k, name))
    assert {(r.doc_id, r.license) for r in license_scan.scan_licenses(documents(texts), long).collect()} == want and len(want) > len(long)
