"""Duplicate removal against brute-force versions, on small texts made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from stationpulse.llm.decontamination import decontaminate
from stationpulse.llm.embedding_dedup import near_vectors
from stationpulse.llm.line_dedup import deduplicate_lines
from stationpulse.llm.near_dedup import near_duplicates, spanning_links
from stationpulse.llm.substring_dedup import remove_repeated_passages

TEXT = "doc_id long, text string, lang string, size int, label string"
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "one"), (905, "ÄÖ \u00a0 x"), (906, "word " * 3000)]


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, 1, "x") for i, t in rows], TEXT)


def variations(seed, words=120, copies=12):
    draw = random.Random(seed)
    base = [f"w{draw.randrange(500)}" for _ in range(words)]
    for _ in range(copies):
        own = list(base)
        for _ in range(draw.randrange(6)):
            own[draw.randrange(words)] = f"x{draw.randrange(500)}"
        yield " ".join(own)


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicates_match_all_pairs(spark):
    rows = [(10 * k + i, t.upper() if i == 3 else t) for k in range(4) for i, t in enumerate(variations(k, copies=10))] + ODD
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = components(sets, linked)
    for block in (256, 4):
        got = {r["doc_id"]: r for r in near_duplicates(frame(spark, rows), block=block).collect()}
        assert {i: r["component_id"] for i, r in got.items()} == want
        assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (want[i] == i) for i, r in got.items())


def test_dense_regions_lose_no_links(spark):
    # One large group of near copies, some of them only linked through others, beside texts that share half of it.
    rows = list(enumerate(variations(21, copies=90)))
    rows += [(200 + i, " ".join(t.split()[:60] + [f"z{i}_{k % 50}" for k in range(9 * i, 9 * i + 60)])) for i, t in rows[:20]]
    sets = {i: {tuple(w[j : j + 5]) for j in range(len(w) - 4)} for i, t in rows for w in [t.split()]}
    want = components(sets, [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])])
    for block in (256, 6):
        got = {r["doc_id"]: r["component_id"] for r in near_duplicates(frame(spark, rows), block=block).collect()}
        assert got == want


def test_links_of_large_groups_match_those_of_small_ones():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**60, 200).astype(np.uint64)
    sets = [np.unique(np.concatenate((base[draw.random(200) < 0.97], draw.integers(0, 2**60, 5).astype(np.uint64)))) for _ in range(40)]
    pairs = [(a, b) for a in range(40) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b]))]
    assert components(range(40), spanning_links(sets, 85)) == components(range(40), pairs)


def test_repeated_passages_match_brute_force(spark):
    draw = random.Random(4)
    shared = [[f"s{draw.randrange(40)}" for _ in range(n)] for n in (49, 50, 51, 130)]
    rows = list(ODD)
    for i in range(40):
        words = []
        for _ in range(draw.randrange(4)):
            words += [f"u{draw.randrange(10**6)}" for _ in range(draw.randrange(60))] + draw.choice(shared)
        rows.append((i, "  ".join(words)))
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][j : j + 50]), i)
    for r in remove_repeated_passages(frame(spark, rows)).collect():
        own = words[r["doc_id"]]
        gone = {k for j in range(len(own) - 49) if first[tuple(own[j : j + 50])] < r["doc_id"] for k in range(j, j + 50)}
        left = b" ".join(w for k, w in enumerate(own) if k not in gone)
        assert (r["n_words"], r["n_removed"], hashlib.sha256(r["text"]).digest()) == (len(own), len(gone), hashlib.sha256(left).digest())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_match_word_edit_distance(spark):
    draw = random.Random(8)
    rows = list(ODD)
    for i in range(30):
        lines = []
        for _ in range(4):
            words = [f"w{k}" for k in range(draw.choice((3, 9, 10)))]
            for _ in range(draw.randrange(3)):
                draw.choice((lambda at: words.pop(at), lambda at: words.insert(at, "new"), lambda at: words.__setitem__(at, f"y{draw.randrange(3)}")))(
                    draw.randrange(len(words)))
            lines.append(" ".join(words))
        rows.append((i, "\n".join([*lines, "", f"only {i}"])))
    seen, want = [], {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            words = line.strip(" \t\r").split(" ")
            repeated = line.strip(" \t\r") and any(
                words == w or min(len(words), len(w)) >= 8 and edits(words, w) <= 1 for w in seen)
            kept += [] if repeated else [line]
            if line.strip(" \t\r"):
                seen.append(words)
        want[i] = None if text is None else "\n".join(kept)
    result = deduplicate_lines(frame(spark, rows))
    assert set(result.columns) == {"doc_id", "text", "lang", "size", "label", "n_lines", "n_removed"}
    assert {r["doc_id"]: r["text"] for r in result.collect()} == want


def test_reordered_lines_hide_no_near_line(spark):
    menu = ["Home | News | Sport | Help | 2019", "Home | Sport | News | Help | 2019", "Home | Sport | News | Help | 2020"]
    long = [f"w{k % 50}" for k in range(300)]
    lines = [*menu, " ".join(long), " ".join(long[:200] + long[201:]), " ".join([*long[:130], "new", *long[131:]]), " ".join(long[1:] + long[:1])]
    got = {r["doc_id"]: r["n_removed"] for r in deduplicate_lines(frame(spark, list(enumerate(lines)))).collect()}
    assert got == {0: 0, 1: 0, 2: 1, 3: 0, 4: 1, 5: 1, 6: 0}


def test_documents_without_id_and_repeated_rows(spark):
    big = 2**60 + 1
    own = " ".join(f"w{k}" for k in range(40))
    rows = [(None, own), (None, "one\ntwo"), (big, own), (big, own), (7, "one\nthree"), (7, "one\nthree"), (8, "one")]
    lines = [(r["doc_id"], r["text"], r["n_lines"], r["n_removed"]) for r in deduplicate_lines(frame(spark, rows)).collect()]
    assert sorted(lines, key=str) == sorted(
        [(None, own, 1, 0), (None, "one\ntwo", 2, 0), (big, own, 1, 0), (7, "one\nthree", 2, 0), (8, "", 1, 1)], key=str)
    near = [tuple(r) for r in near_duplicates(frame(spark, rows)).collect()]
    assert sorted(near, key=str) == sorted(
        [(None, 36, None, True), (None, 1, None, True), (big, 36, big, True), (7, 1, 7, True), (8, 1, 8, True)], key=str)
    docs = frame(spark, rows)
    for stage in (corpus_pipeline.remove_repeated_lines, corpus_pipeline.keep_one_of_near_duplicates):
        docs = stage(spark, docs, "")
    assert sorted((r["doc_id"] or 0) for r in docs.collect()) == [0, 0, 7, big]
    benchmark = spark.createDataFrame([(1, own)], "item_id long, text string")
    assert [(r["doc_id"], r["text"]) for r in decontaminate(docs, benchmark).orderBy("doc_id").collect()] == [
        (None, "one\ntwo"), (7, "one\nthree")]


def test_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 32))
    rows = [(i, (centres[i % 6] + draw.normal(size=32) * 0.08).tolist(), i % 2) for i in range(120)]
    rows += [(200 + i, rows[0][1], 0) for i in range(5)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32]
    odd_rows = [(300 + i, v, 0) for i, v in enumerate(odd)] + [(310, rows[0][1], None), (311, [1.0, 2.0], 0)]
    ids = np.array([r[0] for r in rows])
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    want = components(ids.tolist(), [(int(ids[a]), int(ids[b])) for a, b in zip(*np.nonzero(linked), strict=True)])
    links = dict(zip(ids.tolist(), linked.sum(axis=1).tolist(), strict=True))
    got = near_vectors(spark.createDataFrame(rows + odd_rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(got) == len(rows) + len(odd_rows) and linked.any()
    assert all((r["n_links"], r["component_id"]) == (links.get(r["vec_id"], 0), want.get(r["vec_id"], r["vec_id"])) for r in got)


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeated_passages, deduplicate_lines])
def test_empty_tables(spark, operator):
    assert operator(frame(spark, [])).collect() == []


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_vectors_that_vary_in_few_directions_count_links_at_both_ends(spark, monkeypatch):
    """Small cells, so that most links cross a border."""
    monkeypatch.setattr("stationpulse.llm.embedding_dedup.CELL", 16)
    draw = np.random.default_rng(6)
    middle, directions = draw.normal(size=256), draw.normal(size=(4, 256))
    vectors = middle + 0.25 * draw.normal(size=(500, 4)) @ directions
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(
        [(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    np.fill_diagonal(linked, False)
    assert 1000 < linked.sum() < 100_000
    assert sum(r["n_links"] for r in got.values()) == linked.sum()
    assert all(got[i]["n_links"] == n for i, n in enumerate(linked.sum(axis=1)))


def test_passages_beside_a_document_without_an_id(spark):
    """Ids above 2**53 that differ by one, beside a missing id."""
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, passage), (2**60, passage), (2**60 + 1, f"new {passage}"), (None, None)], "doc_id long, text string")
    got = [(r["doc_id"], r["n_words"], r["n_removed"]) for r in remove_repeated_passages(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, 60, 0), (None, 0, 0), (2**60, 60, 0), (2**60 + 1, 61, 60)], key=str)
