"""The source audit equals a plain count over all documents."""

import re
from collections import Counter, defaultdict

import pytest

from stationpulse.llm import source_divergence as sd

LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain_audit(rows):
    """All divergences of ``(text, lang, source)`` rows, by the definition."""
    docs = [tuple(x or "" for x in row) for row in rows]
    terms = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER)) for text, _, _ in docs]
    found, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for (_, lang, source), words in zip(docs, terms, strict=True):
        found[lang].update(set(words))
        counts[lang, source].update(words)
        counts[lang].update(words)
        sources[lang].add(source)
    result = set()
    for lang, names in sources.items():
        kept = [t for t, n in found[lang].items() if n >= 3]

        def share(group, kept=kept):
            total = sum(counts[group][t] for t in kept)
            return {t: 1 + 10**9 * (counts[group][t] + 1) // (total + len(kept)) for t in kept}

        language = share(lang)
        for source in names:
            p = share((lang, source))
            pairs = []
            for other in names - {source}:
                q = share((lang, other))
                pairs.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode(), other))
            single = [(-((p[t] - language[t]) ** 2 // language[t]), t.encode(), t) for t in kept
                      if counts[lang, source][t] and p[t] > language[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(single)[:200])):
                result |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(values, 1)}
    return result


def audit(spark, rows):
    docs = spark.createDataFrame([(*row, 7) for row in rows], "text string, lang string, source string, rank int")
    got = [tuple(r) for r in sd.audit_sources(docs).select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(got) == len(set(got))
    return set(got)


ODD_ROWS = [
    ("One two TWO three, été ÉTÉ", "fr", "a"), ("one two-three été", "fr", "b"), ("one\ttwo three3three", "fr", None),
    ("one two two two", "fr", "b"), ("one two two two", "fr", "b"), (None, "fr", "c"), ("", None, "a"), ("1 2 3", None, "b"),
    ("日本語 one", "de", "a"), ("日本語 two", "de", "a"), ("日本語", "de", "z"), ("alone", "xx", "a"),
]


def test_equals_plain_count_with_nulls_ties_and_repeated_rows(spark):
    assert audit(spark, ODD_ROWS) == plain_audit(ODD_ROWS)


def test_stripes_that_are_handed_on_early_and_small_blocks_give_the_same(spark, monkeypatch):
    rows = [(" ".join(chr(97 + (i * j) % 23) * (1 + j % 3) for j in range(40)), "en", f"s{i % 3}") for i in range(60)]
    for name, value in (("HELD_ENTRIES", 10), ("TERMS_PER_BLOCK", 5), ("PIECE", 7)):
        monkeypatch.setattr(sd, name, value)
    assert list(sd._fold(iter([]))) == []
    assert sd.term_counts(b"Ab cd  ab " * 9) == {b"ab": 18, b"cd": 9}
    assert audit(spark, rows) == plain_audit(rows)


def test_shares_stay_exact_beyond_64_bits():
    import numpy as np

    counts, total, terms = np.array([3 * 10**14, 0]), np.array([7 * 10**14, 5]), 11
    want = [1 + 10**9 * (int(c) + 1) // (int(n) + terms) for c, n in zip(counts, total, strict=True)]
    assert sd.shares(counts, total, terms).tolist() == want


def test_empty_table_gives_no_rows(spark):
    assert audit(spark, []) == set()


@pytest.mark.parametrize("top", [2])
def test_only_the_top_terms_are_returned(spark, monkeypatch, top):
    monkeypatch.setattr(sd, "TOP_TERMS", top)
    rows = [("a b c d e", "en", "x")] * 3 + [("f g h", "en", "y")] * 3
    want = {r for r in plain_audit(rows) if r[2] == "pair" or r[5] <= top}
    assert audit(spark, rows) == want
