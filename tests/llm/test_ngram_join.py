"""The join against all pairs compared one by one, and components against union-find."""

import random

import pyarrow as pa
import pytest

from fleetlens.operators.components import connected_components
from fleetlens.llm import ngram_join, quality
from fleetlens.llm.ngram_join import keep_one_per_class, similar_classes


def classes_by_brute_force(rows, n, percent):
    def shingles(text):
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).replace("\n", " ").split(" ")
        words = [w for w in words if w]
        return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return {(i, len(sets[i]), label[i]) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_classes_equal_brute_force(documents):
    rng = random.Random(5)
    rows = [(1000, None), (1001, ""), (1002, " \n "), (1003, "one two"), (1004, "ONE  two"), (1005, "one two three")]
    for base in range(4):
        words = [f"w{base}x{rng.randrange(300)}" for _ in range(60 + 40 * base)]
        rows += [(base * 100 + k, edited(rng, words, rng.randrange(9))) for k in range(40)]
        rows += [(base * 100 + 50 + k, " ".join(words)) for k in range(3)]
    rows.append((2000, "long " + " ".join(f"t{k % 977}" for k in range(30000))))
    for n, percent in ((4, 85), (5, 80)):
        got = similar_classes(documents(rows), n=n, percent=percent).collect()
        assert len(got) == len(rows)
        assert {tuple(r) for r in got} == classes_by_brute_force(rows, n, percent)


def test_one_document_per_class_stays(documents):
    text = " ".join(f"word{k}" for k in range(50))
    docs = documents([(3, text), (1, text), (2, text + " end"), (4, "something else"), (5, None), (6, None)])
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6]
    assert keep_one_per_class(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(0, 60)]
    star = [(100 + k, 999) for k in range(50)]
    links = spark.createDataFrame(chain + star + star + [(7, 7), (500, 501)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(61)}, **{100 + k: 100 for k in range(50)}, 999: 100, 500: 500, 501: 500}
    assert connected_components(links.limit(0)).count() == 0


def test_rows_without_an_id_stay(documents):
    text = " ".join(f"w{k}" for k in range(40))
    table = documents([(1, text), (2, text), (None, text), (None, None), (3, "other words")]).withColumnRenamed("doc_id", "key")
    found = sorted((tuple(r) for r in similar_classes(table, id_col="key").collect()), key=repr)
    assert [r[2] for r in found if r[0] is None] == [None, None]
    kept = keep_one_per_class(table, id_col="key").collect()
    assert sorted(r.key for r in kept if r.key is not None) == [1, 3] and len(kept) == 4


@pytest.mark.parametrize("module, job", [(ngram_join, keep_one_per_class), (quality, quality.keep_good)])
def test_long_texts_reach_workers_in_small_batches(documents, monkeypatch, module, job):
    class Measured(Exception):
        pass

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["n"])

    def measure(df, name):
        texts = df.sparkSession.range(0, 2000, 1, 1).selectExpr("repeat('long text ', 1000) AS text")
        raise Measured([r.n for r in texts.mapInArrow(sizes, "n long").collect()])

    monkeypatch.setattr(module, "materialize", measure)
    with pytest.raises(Measured) as found:
        job(documents([(1, "a few words")]))
    assert sum(found.value.args[0]) >= 20_000_000 and max(found.value.args[0]) < 8_000_000
