"""Divergence of sources against sums over every term, in whole numbers of any size."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from retail_spark.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def expected(rows):
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]
        groups[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = set()
    for lang, of_docs in documents.items():
        terms = [t for t, n in of_docs.items() if n >= 3]
        own = {s: Counter({t: c[t] for t in terms}) for (l, s), c in groups.items() if l == lang}

        whole = sum(own.values(), Counter())
        words = {id(c): sum(c.values()) + len(terms) for c in [whole, *own.values()]}
        share = lambda counts, term: 1 + 1_000_000_000 * (counts[term] + 1) // words[id(counts)]
        apart = lambda p, q: (p - q) * (p - q) // q
        for source, counts in own.items():
            pairs = {o: sum(apart(share(counts, t), share(c, t)) for t in terms) for o, c in own.items() if o != source}
            top = {t: apart(share(counts, t), share(whole, t)) for t in terms
                   if counts[t] and share(counts, t) > share(whole, t)}
            for part, values, most in (("pair", pairs, None), ("term", top, 200)):
                order = sorted(values, key=lambda i: (-values[i], i.encode()))[:most]
                out |= {(lang, source, part, item, values[item], i + 1) for i, item in enumerate(order)}
    return out


def test_matches_sums_over_all_terms(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_POSTINGS", 100)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 50)
    monkeypatch.setattr(source_divergence, "TEXT_SLICE", 7)
    rng = random.Random(3)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)] + ["Über", "über", "ÜBER", "日本", "The", "the"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 40))) + rng.choice(["", "!", " 42", "-x"]),
             rng.choice(["en", "de", None]), rng.choice(["web", "books", "wiki", "é", None, ""]), "x") for i in range(400)]
    rows += [(900 + i, "the same passage", "en", "web", "x") for i in range(300)]
    rows += [(1, None, "en", "silent", None), (2, "one two", "xx", "a", None), (3, "", "xx", "b", None)]
    found = source_divergence.source_divergence(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == expected(rows)


def test_documents_table(spark, sf0001):
    rows = [(0, *r, None) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text", "lang", "source").collect()]
    assert set(map(tuple, source_divergence.document_divergence(spark, sf0001).collect())) == expected(rows)


def test_no_documents(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
