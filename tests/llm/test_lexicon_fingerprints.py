import hashlib
import random

from fleetlens.llm import lexicon_fingerprints as L


def prose(seed, n, words=3000):
    rng = random.Random(seed)
    return " ".join(f"w{int(words * rng.random() ** 2)}" for _ in range(n))


def edited_by_hand(texts):
    """The stated edit, text by text: ``texts`` in descending id order."""
    for k, text in enumerate(texts):
        half = len(text) // 2
        yield text[:len(text) - half] + texts[(k + 1) % len(texts)][:half]


def test_report_on_odd_texts(documents):
    texts = [prose(k, 30 + 7 * k) for k in range(60)]
    texts += [None, "", " \t\n", "one", "Éa 🙂 été", texts[5], texts[5], prose(99, 20_000)]
    rows = {r.doc_id: r for r in L.edit_report(documents(list(enumerate(texts)))).collect()}
    assert len(rows) == len(texts)
    plain = [t or "" for t in texts][::-1]
    for i, text, edited in zip(reversed(range(len(texts))), plain, edited_by_hand(plain)):
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[5].fingerprint == rows[65].fingerprint == rows[66].fingerprint
    assert rows[66].near_next == 1 and rows[60].fingerprint == rows[61].fingerprint
    ordinary = [rows[k] for k in range(20, 60)]
    assert sum(r.near_edited > r.near_next for r in ordinary) >= 38


def test_neighbours_across_many_ranges(documents, monkeypatch):
    monkeypatch.setattr(L, "NEIGHBOURS_A_RANGE", 7)
    ids = random.Random(3).sample(range(-500, 500), 120)
    table = documents([(i, f"t{i}") for i in ids]).select("doc_id", "text")
    got = {r.doc_id: r.next_text for r in L.with_next(table, "doc_id", ["text"]).collect()}
    falling = sorted(ids, reverse=True)
    assert got == {a: f"t{b}" for a, b in zip(falling, falling[1:] + falling[:1])}


def test_missing_and_repeated_ids_keep_their_rows(documents):
    table = documents([(None, "a b"), (None, None), (4, "a b"), (4, "a b"), (4, "c")])
    assert L.edit_report(table).count() == 5
    assert L.edit_report(documents([(None, "a")])).count() == 1
    assert L.edit_report(table.limit(0)).count() == 0


def test_lexicon_holds_the_band(documents):
    texts = ["common " + ("middling " if k % 20 == 0 else "") + f"rare{k}" for k in range(1000)]
    lexicon = L.build_lexicon(documents(list(enumerate(texts)))).first()["lexicon"]
    assert len(lexicon) == L.SLOTS and sum(map(len, lexicon)) == 1


def test_likeness_follows_shared_words(spark, documents):
    words = prose(1, 400).split()
    texts = [prose(k + 100, 300) for k in range(200)] + [" ".join(words), " ".join(words[:-8]), " ".join(words[:200] + prose(7, 200).split())]
    table = documents(list(enumerate(texts)))
    hashes = {r.doc_id: r.h for r in L.with_fingerprint(table, "text", L.build_lexicon(table), "h").collect()}
    pairs = spark.createDataFrame([(k, hashes[200], hashes[k]) for k in (201, 202, 0)], "k int, a array<int>, b array<int>")
    near = {r.k: r.n for r in pairs.select("k", L.likeness("a", "b").alias("n")).collect()}
    assert near[201] >= 0.8 > near[202] > near[0]
