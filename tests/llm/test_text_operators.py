"""Each text operator against a plain version of the same rules, on small made-up rows."""

import pickle
import re
import tracemalloc

import numpy as np
import pytest

from fleetlens.llm import decontaminate, quality, repeated_text, toxicity

WORDS = [f"{a}{b}" for a in ("ba", "ko", "mi", "ru", "te") for b in ("lan", "dor", "sik", "pel", "van", "gut")]


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "é"), (5, "x" * 70_000), (6, "a b " * 3000)]


def test_repeated_passages_equal_brute_force(documents):
    shared = prose(1, 60)
    rows = [*ODD, (10, prose(2, 50) + shared + prose(3, 9)), (11, shared), (12, prose(4, 30) + " " + shared[:250] + "é" + shared[250:]), (13, shared), (14, prose(5, 80))]
    texts = {i: (t or "").encode() for i, t in rows}
    places = {}
    for i, b in texts.items():
        for k in range(len(b) - 199):
            places.setdefault(b[k:k + 200], []).append((i, k))
    gone = {i: np.zeros(len(b), bool) for i, b in texts.items()}
    for found in places.values():
        for i, k in found if len(found) > 1 else []:
            gone[i][k:k + 200] = True
    got = {r.id: r for r in repeated_text.remove_repeats(documents(rows)).collect()}
    for i, b in texts.items():
        assert bytes(got[i].kept) == np.frombuffer(b, np.uint8)[~gone[i]].tobytes()
        assert len(got[i].spans) == np.count_nonzero(np.diff(gone[i].astype(int), prepend=0) == 1)
    assert repeated_text.remove_repeats(documents(rows).limit(0)).count() == 0


def test_buckets_of_later_places_name_equal_strings_alike():
    text = np.frombuffer((prose(7, 90) + prose(8, 3) + prose(7, 90)).encode(), np.uint8)
    found = repeated_text.core_buckets(repeated_text.Spans(text))
    strings = [text[k:k + repeated_text.CORE].tobytes() for k in range(len(text) - repeated_text.CORE + 1)]
    assert len(found) == len(strings)
    assert len(set(zip(found.tolist(), strings))) == len(set(strings)) == len(set(found.tolist())) < len(strings)


def test_passages_that_differ_near_their_ends_are_told_apart(documents):
    """Shared strings of 199, 200 and 201 bytes, at different distances from other text."""
    shared = prose(9, 60)
    rows = [(i, prose(20 + i, i) + chr(65 + i) + shared[i % 7:i % 7 + size] + chr(75 + i) + prose(40 + i, 30)) for i, size in enumerate((199, 200, 201, 206, 199, 230))]
    places = {}
    for i, text in rows:
        for k in range(len(text) - 199):
            places.setdefault(text[k:k + 200], []).append((i, k))
    gone = {i: set() for i, _ in rows}
    for found in places.values():
        for i, k in found if len(found) > 1 else []:
            gone[i].update(range(k, k + 200))
    got = {r.id: r.n_bytes - len(r.kept) for r in repeated_text.remove_repeats(documents(rows)).collect()}
    assert got == {i: len(g) for i, g in gone.items()} and len(set(got.values())) > 2


def test_plain_rules_equal_brute_force(documents):
    rows = [*ODD, (7, "one two\none two\n\n  \none  two\n#$ five"), (8, "a b c d e f a b c d e g"), (9, prose(6, 400))]
    got = {r.doc_id: r for r in quality.judge_quality(documents(rows)).collect()}
    for i, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        count = {}
        for w in windows:
            count[w] = count.get(w, 0) + 1
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_perplexity_rejects_noise_and_keeps_prose(documents):
    noise = " ".join(w + "%$&#"[k % 4] * 3 for k, w in enumerate(prose(7, 200).split()))
    rows = [(k, prose(k, 150 + k)) for k in range(60)] + [(100, noise), (101, "ba " * 9 + "kolan " * 400 + prose(101, 9))]
    kept = {r.doc_id for r in quality.keep_good(documents(rows)).collect()}
    assert kept == set(range(60))


def test_probabilities_equal_plain_kneser_ney(documents):
    texts = [prose(k, 60) for k in range(12)] + ["é" * 9, "", "a"]
    spot = 1 << quality.KEY_BITS
    found = {r.gram: r.p for r in quality.smoothed(quality.count_grams(documents(list(enumerate(texts))), "text")).collect()}
    counts = [{}]
    for raw in (t.encode() for t in texts):
        for k in range(len(raw)):
            gram = tuple(b + 1 for b in raw[max(0, k - quality.ORDER + 1):k + 1])
            gram = (0,) * (quality.ORDER - len(gram)) + gram
            counts[0][gram] = counts[0].get(gram, 0) + 1
    while len(next(iter(counts[-1]))) > 1:
        shorter = {}
        for gram in counts[-1]:
            shorter[gram[1:]] = shorter.get(gram[1:], 0) + 1
        counts.append(shorter)

    def given(level, n):
        n1, n2, n3, n4 = (list(counts[level].values()).count(k) for k in (1, 2, 3, 4))
        once = n1 / (n1 + 2 * n2)
        k, a, b = {1: (1, n1, n2), 2: (2, n2, n3)}.get(n, (3, n3, n4))
        return min(max(k - (k + 1) * once * b / a if a else 0.0, 0.1 * k), 0.9 * k)

    def probability(level, gram):
        if level == len(counts):
            return 1 / 256
        after = [(g, n) for g, n in counts[level].items() if g[:-1] == gram[:-1]]
        if not after:
            return probability(level + 1, gram[1:])
        total, n = sum(n for _, n in after), counts[level].get(gram, 0)
        left = sum(given(level, n) for _, n in after) / total
        return (n - given(level, n) if n else 0) / total + left * probability(level + 1, gram[1:])

    for gram in list(counts[0])[::40]:
        key = sum(b * spot ** k for k, b in enumerate(reversed(gram)))
        assert found[key] == pytest.approx(probability(0, gram), rel=1e-9)
    assert len(found) == len(counts[0])
    context = list(counts[0])[7][:-1]
    assert sum(probability(0, (*context, b + 1)) for b in range(256)) == pytest.approx(1)


def test_keys_of_a_block_take_little_memory():
    data, bounds = np.full(1_000_000, 97, np.uint8), np.arange(0, 1_000_001, 1000)
    tracemalloc.start()
    try:
        keys = quality.gram_keys(data, bounds)
        assert tracemalloc.get_traced_memory()[1] < 3.5 * keys.nbytes
    finally:
        tracemalloc.stop()
    short = quality.gram_keys(np.frombuffer(b"abcdefgh", np.uint8), np.array([0, 0, 1, 3, 8]))
    parts = [[k >> quality.KEY_BITS * back & 511 for back in range(quality.ORDER)] for k in short.tolist()]
    assert ["".join(chr(c - 1) for c in reversed(p) if c) for p in parts] == ["a", "b", "bc", "d", "de", "def", "defg", "defgh"]


def test_every_text_teaches_the_model(documents):
    shared = [(k, prose(k, 150)) for k in range(40)]
    capitals = [(k, prose(k, 150).upper()) for k in range(100, 120)]
    found = {r.doc_id: r.perplexity for r in quality.judge_quality(documents(shared + capitals)).collect()}
    assert max(found[k] for k, _ in capitals) < 3 * max(found[k] for k, _ in shared)


def test_word_order_and_scripts_count(documents):
    # Made-up phrases: the same words in another order, and letters 16 code points further on.
    phrases = [prose(k, 6) for k in range(20)]
    rows = [(k, " ".join(np.random.default_rng(k).permutation(phrases))) for k in range(60)]
    rows.append((100, " ".join(np.random.default_rng(100).permutation(" ".join(phrases).split()))))
    greek = str.maketrans("abcdefghijklmnop", "".join(chr(0x391 + k) for k in range(16)))
    rows += [(k, prose(k, 150).translate(greek), "el") for k in range(200, 260)]
    rows.append((300, "".join(chr(ord(c) + 16) if ord(c) > 127 else c for c in prose(300, 150).translate(greek)), "el"))
    kept = {r.doc_id for r in quality.keep_good(documents(rows)).collect()}
    assert kept == {r[0] for r in rows} - {100, 300}


@pytest.mark.parametrize("tables", [20, 190])
def test_a_large_kind_of_text_has_its_own_band(documents, tables):
    # Made-up rows of numbers beside 380 texts: a share of 5% or 33%.
    numbers = lambda k: " ".join(f"{a};{b}" for a, b in np.random.default_rng(k).integers(0, 30, (150, 2)))
    noise = [(k, " ".join(w + "%$&#"[j % 4] * (2 + j % 50) for j, w in enumerate(prose(k, 200).split()))) for k in range(2000, 2004)]
    good = [(k, prose(k, 150)) for k in range(380)] + [(k, numbers(k)) for k in range(1000, 1000 + tables)]
    kept = {r.doc_id for r in quality.keep_good(documents(good + noise)).collect()}
    assert kept == {k for k, _ in good}


def test_decontamination(spark, documents):
    item = "Alpha beta, gamma delta epsilon zeta eta theta iota kappa lambda mu."
    items = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (4, "...")], "item_id long, text string")
    rows = [*ODD, (10, "x " + item.lower().replace(",", ";") + " y"), (11, "a SHORT-item here"), (12, "alpha beta gamma delta"), (13, "short other item")]
    got = {r.doc_id: (r.n_hit, r["items"]) for r in decontaminate.find_contamination(documents(rows), items).collect()}
    assert {i: g for i, g in got.items() if g[0]} == {10: (12, ["1"]), 11: (2, ["2"])}
    clean = decontaminate.keep_clean(documents(rows), items)
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in rows} - {10, 11}


def test_benchmark_hits_equal_brute_force(documents):
    """Random texts over few words, so that short items and windows meet often."""
    rng = np.random.default_rng(3)
    line = lambda n: "".join(w + rng.choice([" ", ", ", "\n", "-"]) for w in rng.choice(["Ab", "c", "é1", "D"], n))
    items = [*((f"i{k}", line(int(rng.integers(0, 7)))) for k in range(12)), *((f"j{k % 9}", line(14)) for k in range(30)), ("none", None), (None, "zz yy"), ("blank", "?!")]
    rows = [*ODD, *((10 + k, line(int(rng.integers(0, 60)))) for k in range(60)), (90, items[15][1] * 2), (90, "x ZZ yy")]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    windows = [(i or "", w[k:k + 10]) for i, t in items for w in [words(t)] if w for k in range(max(1, len(w) - 9))]
    expected = []
    for i, text in rows:
        own, hit, found = words(text), set(), set()
        for item, window in windows:
            for k in range(len(own) - len(window) + 1):
                if own[k:k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    found.add(item)
        expected.append((i, len(own), len(hit), sorted(found)))
    benchmark = documents([]).sparkSession.createDataFrame(items, "item_id string, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_contamination(documents(rows), benchmark).collect()]
    assert sorted(got) == sorted(expected) and any(e[2] for e in expected)
    assert {r.n_hit for r in decontaminate.find_contamination(documents(rows), benchmark.limit(0)).collect()} == {0}


def test_benchmark_windows_take_little_memory():
    items = [(str(k), prose(k, 400)) for k in range(300)]
    known = decontaminate.BenchmarkWindows(items)
    assert len(pickle.dumps(known)) < 10 * sum(len(t) for _, t in items)


def test_toxic_documents_are_found_in_held_out_rows(spark, documents):
    rows, labels = list(ODD), []
    for k in range(100, 500):
        toxic = k % 4 == 0
        rows.append((k, prose(k, 80) + (" vilegrub nastyfen " if toxic else "") + prose(k + 1000, 20)))
        if k % 5:
            labels.append((k, int(toxic)))
    model = toxicity.fit_toxicity(documents(rows), spark.createDataFrame([*labels, (7, None), (None, 1)], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(rows), model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert {i for i, s in scores.items() if s >= 0.5} == {k for k in range(100, 500) if k % 4 == 0}
