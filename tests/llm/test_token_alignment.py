import hashlib
import os
from collections import Counter

import numpy as np

from fleetlens.llm import token_alignment as T

ODD = ["a", "It's 12.5 <|endoftext|> </s> ok", " two  spaces   three ", "tab\tline\n next\n\n  x \n", "\x1c x!\x1cy \x85 z", "naïve Éa 🙂🙂 ﬁ Ａ ①", "a b　 c​ d",
       "x▁y", None, "", " ", "\n", "\x00 a", "é e ́", "longword" * 900, "the same", "the same", "中文 字 русский язык", "'ll 's it 's", "  \ta"]


def plain_report(rows):
    """Every document on its own, with whole-text encodings and all pairs compared."""
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    both = T.Encoders(folder)
    links, found = {}, {}
    for i, text in rows:
        a_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids
        b_ids = both.b.encode(text or "")
        a_ends, b_ends = np.cumsum([len(both.a_bytes[x]) for x in a_ids]), np.cumsum([len(both.b_bytes[x]) for x in b_ids])
        whole = (" " + (text or "")).encode()
        if not text or not b"".join(both.a_bytes[x] for x in a_ids) == whole == b"".join(both.b_bytes[x] for x in b_ids):
            found[i], links[i] = (0, 0, 0, ""), []
            continue
        groups, k, m = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            x, y = a_ids[k:(k := int(np.searchsorted(a_ends, end)) + 1)], b_ids[m:(m := int(np.searchsorted(b_ends, end)) + 1)]
            groups.append(",".join(map(str, x)) + "|" + ",".join(map(str, y)))
        found[i] = (len(a_ids), len(b_ids), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
        a_from, b_from = [0, *a_ends[:-1]], [0, *b_ends[:-1]]
        links[i] = [(x, y) for x, s, e in zip(a_ids, a_from, a_ends) for y, p, q in zip(b_ids, b_from, b_ends) if s < q and p < e]
    counts = Counter(p for own in links.values() for p in own)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    return {i: (*found[i][:3], len(own), sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own), found[i][3]) for i, own in links.items()}


def test_equals_plain_version(documents):
    rows = list(enumerate(ODD))
    got = {r.doc_id: tuple(r)[1:] for r in T.align_tokenizers(documents(rows)).collect()}
    assert got == plain_report(rows)


def test_empty_table_and_texts(documents):
    assert T.align_tokenizers(documents([(1, "x")]).limit(0)).count() == 0
    rows = T.align_tokenizers(documents([(1, None), (None, ""), (2, ""), (2, "")])).collect()
    assert len(rows) == 4 and {tuple(r)[1:] for r in rows} == {(0, 0, 0, 0, 0, 0, "")}


def test_groups_of_overlapping_tokens():
    a, b, x, y = T.align(np.array([0, 2, 5]), np.array([2, 5, 6]), np.array([0, 3, 5]), np.array([3, 5, 6]))
    assert a.tolist() == [0, 0, 1] and b.tolist() == [0, 0, 1]
    assert list(zip(x.tolist(), y.tolist())) == [(0, 0), (1, 0), (1, 1), (2, 2)]
