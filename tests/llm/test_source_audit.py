"""The audit of sources against plain loops over every word of every source, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from shipwise.llm import source_audit
from shipwise.llm.source_audit import audit_sources


def audit_by_loops(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        sources[lang].add(source)
    found = set()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        total = {s: sum(counts[lang, s][t] for t in kept) for s in names}
        share = lambda n, total: 1 + 1_000_000_000 * (n + 1) // (total + len(kept))
        everywhere = lambda t: share(sum(counts[lang, s][t] for s in names), sum(total.values()))
        for source in names:
            p = {t: share(counts[lang, source][t], total[source]) for t in kept}
            pairs = []
            for other in names - {source}:
                q = {t: share(counts[lang, other][t], total[other]) for t in kept}
                pairs.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()))
            telling = [(-((p[t] - everywhere(t)) ** 2 // everywhere(t)), t.encode()) for t in kept if counts[lang, source][t] and p[t] > everywhere(t)]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(telling)[:top])):
                found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


def made_up_rows() -> list[tuple]:
    rng = random.Random(11)
    words = ["".join(rng.choices("abCDé", k=rng.randint(1, 3))) for _ in range(80)]
    text = lambda some: " 1,".join(rng.choices(some, k=rng.randint(0, 40)))
    rows = [(text(words[i % 5 * 10 :]), f"l{i % 2}", f"s{i % 5}") for i in range(150)]
    # Odd rows: nulls, a source without letters, a language whose terms are all rare, one very frequent word.
    return rows + [(None, "l0", "none"), ("12 !", "l0", None), ("rare", "l2", "x"), ("words", "l2", None), ("a b", None, "s1"), ("a " * 20_000, "l1", "s0")] + [("a b\n", None, None)] * 3


def test_audit_matches_loops(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_WORDS", 300)  # many runs to merge
    monkeypatch.setattr(source_audit, "BATCH_PAIRS", 50)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "extra") for row in rows], "text string, lang string, source string, term string").repartition(5)
    found = audit_sources(docs, top=7).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == audit_by_loops(rows, 3, 7)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_sums_beyond_64_bits():
    import numpy as np

    values = np.full(40, 2**62) * np.where(np.arange(40) % 4, 1, -1)
    assert dict(source_audit._summed(np.arange(40) % 2, values)) == {0: 0, 1: 20 * 2**62}
