"""Mixing, token records, web archives and url rules on small made-up tables."""

import hashlib
import os

import numpy as np
import pandas as pd
import pytest

from fleetlens.llm import mixing, token_records, url_rules, warc
from fleetlens.session import work_folder


def test_mix_reaches_targets_and_repeats_itself(documents):
    rows = [(k, "w " * (k % 37), "en", [None, "a", "b", "b", "b"][k % 5]) for k in range(3000)] + [(9000, None, None, "c"), (9001, "", "en", "c")]
    mixed = [r.asDict() for r in mixing.mix_sources(documents(rows)).collect()]
    assert len(mixed) == len(rows)
    for source in {r["source"] for r in mixed}:
        own = [r for r in mixed if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 37
        assert max(r["copies"] for r in own) <= 3
    again = {r.id: r.copies for r in mixing.mix_sources(documents(rows[::-1])).collect()}
    assert again == {r["id"]: r["copies"] for r in mixed}
    assert mixing.apply_mix(documents(rows)).count() == sum(again.values())
    assert mixing.mix_sources(documents(rows).limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_a_very_large_document_does_not_move_its_source_off_target(documents, seed):
    rng = np.random.default_rng(seed)
    rows = [(seed * 10_000 + k, "w " * int(n), "en", "ab"[k % 2]) for k, n in enumerate(rng.integers(1, 60, 1200))]
    rows += [(-1 - seed, "w " * 4500, "en", "a"), (None, "w w", "en", "b"), (None, "w", "en", "b")]
    mixed = mixing.mix_sources(documents(rows)).collect()
    assert len(mixed) == len(rows)
    for source in "ab":
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 0.01 * own[0].target


def test_rounding_keeps_every_expected_share():
    rng = np.random.default_rng(5)
    sizes, fraction = np.array([900, 300, 20, 5, 5, 1, 0]), np.array([0.3, 0.8, 0.5, 0.25, 0.9, 0.4, 0.6])
    copies = np.zeros(len(sizes))
    for _ in range(4000):
        group = pd.DataFrame({"size": sizes, "draw": rng.integers(0, 1 << 62, len(sizes)), "fraction": fraction, "k": range(len(sizes))})
        done = mixing.pivot(group).sort_values("k")
        assert done["extra"].isna().sum() <= 1
        copies += done["extra"].astype(float).fillna(done["fraction"]).to_numpy()
    assert copies / 4000 == pytest.approx(fraction, abs=0.04)


def test_targets_stop_at_three_times_the_size():
    assert mixing.fill_targets([100, 100, 10], [1, 2, 3]) == pytest.approx([60, 120, 30])
    assert mixing.fill_targets([0, 5], [1, 1]) == [0, 5]


def test_token_records_round_trip(spark, documents):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_records.VOCABULARY)
    texts = ["It's x.y'z 12.5 <|endoftext|> |a| a|b", None, "", "Éa éa, «b».", "a' .' '. 'sx don't,'t", "word " * 20000, "same", "same"]
    rows = [(50 - k, t) for k, t in enumerate(texts)]
    folder = work_folder(spark, "test-tokens")
    token_records.write_token_records(documents(rows), folder, path)
    tokenizer, start = Tokenizer.from_file(path), 0
    got = {r.id: r for r in token_records.read_token_records(spark, folder).collect()}
    for i, text in sorted(rows):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(got[i].ids, "<u4").tolist() == want and got[i].start == start
        start += len(want)


def test_damaged_records_are_noticed():
    record = bytearray(token_records.frame(b"abcd"))
    assert token_records.unframe(bytes(record)) == b"abcd"
    record[13] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe(bytes(record))


def test_archive_round_trip(spark):
    big = "<p>é</p>" * 900
    rows = [(1, "http://a.b/\n", big), (2, None, big), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (6, "u", ""), (7, "u", big + "!"), (7, "u", big + "!")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = work_folder(spark, "test-archive")
    segments = warc.read_segments(warc.write_archive(pages, folder, segment_bytes=500), folder)
    assert segments.where("record_type = 'continuation'").count() > 10
    got = sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload)) for r in warc.reassemble(segments).collect())
    whole = [(i, "response", None, len(b), hashlib.sha1(b).hexdigest(), b) for i, _, t in rows for b in [(t or "").encode()]]
    whole[0] = (1, "revisit", 2, *whole[0][3:5], None)
    assert [g[:5] for g in got] == [w[:5] for w in whole]
    assert [g[5] or b"" for g in got] == [w[5] or b"" for w in whole]


def test_longest_rule_wins(spark):
    urls = ["http://EXAMPLE.org/es/1", "https://www.example.org/en/12?x", "http://org.evil/es/", "http://x.com/de/#a", "http://x.com/fr/", "http://organ/", "org/",
            None, "http://example.org", "http://example.org/en/2"] + ["http://x.com/de/hot"] * 50
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.SITE_RULES, "verdict string, host string, path string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert [got[k] for k in range(10)] == [("example.org/es/", "block"), ("example.org/en/1", "block"), (None, "allow"), ("com/de/", "block"), ("com/fr/", "allow"),
                                           (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("org/", "allow")]
    assert all(got[k] == ("com/de/", "block") for k in range(10, 60))
