"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from llm_plain import lower

from mixspark.llm import phrases
from mixspark.llm.phrases import frequent_prefixes, top_phrases


def plain_phrases(rows, top, most, least, percent):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, most + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in found.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i : i + n]] = max(longer[p[i : i + n]], a)
        ranked = []
        for p, a in found.items():
            if longer[p] and 100 * longer[p] >= percent * a:
                continue
            score, k = min((1000000 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        n = sum(a for p, a in c.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def test_phrases(docs, no_docs, monkeypatch):
    rows = [(r.text, r.lang) for r in docs.collect()]
    mined = lambda *args: sorted(tuple(r) for r in top_phrases(docs, *args).collect())
    want = plain_phrases(rows, 50, 3, 10, 50)
    assert len(want) > 60
    assert mined(50) == want
    assert mined(30, 4, 5, 80) == plain_phrases(rows, 30, 4, 5, 80)
    # Small buckets make most words hot, which sends their phrases other ways.
    monkeypatch.setattr(phrases, "_BUCKET", 400)
    assert mined(50) == want
    assert mined(30, 4, 5, 80) == plain_phrases(rows, 30, 4, 5, 80)
    assert top_phrases(no_docs, 10).count() == 0


def test_prefix_counts():
    rng = random.Random(2)
    suffixes = [(rng.randrange(1, 5), rng.randrange(1, 5), rng.randrange(4)) for _ in range(400)]
    times = [rng.randrange(1, 4) for _ in suffixes]
    want = Counter()
    for s, n in zip(suffixes, times):
        want[(*s[:2], 0)] += n
        if s[2]:
            want[s] += n
    found, f = frequent_prefixes(np.array(suffixes, dtype=np.uint64).T, np.array(times), 20, False)
    assert dict(zip(map(tuple, found.T.tolist()), f.tolist())) == {p: n for p, n in want.items() if n >= 20}
