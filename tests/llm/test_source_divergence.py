from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from loanlens.llm import source_divergence as module
from loanlens.llm.source_divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(docs, least, top):
    groups = defaultdict(Counter)
    in_docs = defaultdict(Counter)
    for lang, source, text in docs:
        lang, source, text = lang or "", source or "", text or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text)]
        groups[lang, source].update(terms)
        in_docs[lang].update(set(terms))
    rows = set()
    for lang in in_docs.keys() | {g[0] for g in groups}:
        kept = [t for t, n in in_docs[lang].items() if n >= least]
        sources = [s for l, s in groups if l == lang]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        p = {s: shares(groups[lang, s]) for s in sources}
        q = shares(sum((groups[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(p[s][t] - q[t], t) for t in kept if groups[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[: top if part == "term" else None]
                rows |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return rows


def test_matches_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(module, "HELD", 50)
    rng = random.Random(8)
    words = ["Alpha", "beta", "ÉCOLE", "école", "naïve", "x", "大学", "under_score", "it's", "a b", "z9z", "\U0001f600", "ﬀ"] + [f"w{chr(97 + i)}" for i in range(20)]
    docs = [(rng.choice(["en", "fr"]), rng.choice("abcc"), " ".join(rng.choices(words, k=rng.randint(0, 40)))) for _ in range(150)]
    docs += rng.choices(docs, k=60) + [docs[0]] * 200 + [("en", "b", docs[0][2])] * 3
    docs += [(None, "a", "alpha"), (None, None, None), ("en", None, ""), ("de", "only", None), ("fr", "a", "beta " * 50_000)]
    table = spark.createDataFrame(docs, "lang string, source string, text string").repartition(5)
    got = {tuple(r) for r in source_divergence(table, least_docs=12, top=7).collect()}
    assert got == plain_divergence(docs, 12, 7)
    assert source_divergence(table.limit(0)).count() == 0
