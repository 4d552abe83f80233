"""Models, packing, surrogates, leaks and URL rules, on small texts made up for the tests."""

import itertools
import os
import random
import re

import numpy as np
import pytest

from stationpulse.llm import decontamination, packing, pii, quality, toxicity, url_rules

TEXT = "doc_id long, text string, score double"
ODD = [(900, None, None), (901, "", None), (902, " \n\n ", None), (903, "one\n" * 5000, None)]


def words(draw, n):
    return " ".join("".join(draw.choice("abdegilmnorst") for _ in range(draw.randrange(2, 8))) for _ in range(n))


def test_quality_of_unseen_documents(spark):
    draw = random.Random(1)
    rows = [(i, "\n".join(words(draw, 20).capitalize() + "." if i % 2 else words(draw, 20).replace(" ", " | ") for _ in range(6)), None)
            for i in range(200)]
    docs = spark.createDataFrame(rows + ODD, TEXT).drop("score")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(150, None), (9999, 1)], "doc_id long, quality int")
    got = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()}
    assert all((got[i] >= 0.5) == (i % 2 == 1) for i in range(100, 200)) and all(0 <= s <= 1 for s in got.values())


def test_line_marginals_match_all_labelings():
    draw = np.random.default_rng(0)
    score, transition, lines = draw.normal(size=7), draw.normal(size=(2, 2)), np.array([4, 1, 2])
    good, pairs = quality.marginals(score, lines, transition)
    want, want_pairs, first = np.zeros(7), np.zeros((2, 2)), 0
    for n in lines:
        total, sums, moves = 0.0, np.zeros(n), np.zeros((2, 2))
        for code in range(2**n):
            y = [code >> k & 1 for k in range(n)]
            p = np.exp(sum(score[first + k] * y[k] for k in range(n)) + sum(transition[a, b] for a, b in zip(y, y[1:], strict=False)))
            total += p
            sums += p * np.array(y)
            for a, b in zip(y, y[1:], strict=False):
                moves[a, b] += p
        want[first : first + n] = sums / total
        want_pairs += moves / total
        first += n
    assert np.allclose(good, want) and np.allclose(pairs, want_pairs)


def test_toxicity_of_unseen_documents(spark):
    draw = random.Random(2)
    rows = [(i, words(draw, 60) + (f" you {draw.choice(('fool', 'twit'))} " if i % 4 == 0 else " ") + words(draw, 60), None) for i in range(400)]
    docs = spark.createDataFrame(rows + ODD, TEXT).drop("score")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(300, None)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 4 == 0) for i in range(200, 400)]) > 0.97 and len(got) == 404


def test_words_that_are_toxic_only_together(spark):
    draw = random.Random(5)
    rows = []
    for i in range(900):
        a, b = draw.randrange(2), draw.randrange(2)  # each of the four made-up words is as frequent in either class
        rows.append((i, f"{('qix', 'vop')[a]} {words(draw, 20)} {('rul', 'zek')[b]}", int(a == b)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i < 600], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert sum((got[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[600:]) >= 0.95 * 300


def test_lines_know_their_neighbours_within_a_text():
    features, _, lines = quality.line_features(["Aa b\n12 34\n!!", None, "x y z"])
    own, before, after = np.split(features, 3, axis=1)
    assert lines.tolist() == [3, 1, 1]
    assert (before[1:3] == own[:2]).all() and (after[:2] == own[1:3]).all()
    assert not before[[0, 3, 4]].any() and not after[[2, 3, 4]].any()


def test_models_without_labels(spark):
    docs = spark.createDataFrame(ODD, TEXT).drop("score")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_quality(docs, quality.learn_quality(docs, none)).count() == len(ODD)
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, none)).count() == len(ODD)


def test_best_fit_matches_a_plain_search():
    draw = random.Random(3)
    sizes = sorted((draw.randrange(1, 65) for _ in range(400)), reverse=True)
    room: list[int] = []
    for size, (sequence, offset) in zip(sizes, packing.best_fit(sizes, 64), strict=True):
        fits = [r for r in room if r >= size]
        if sequence == len(room):
            assert not fits
            room.append(64)
        assert offset == 64 - room[sequence] and room[sequence] == min(fits, default=64)
        room[sequence] -= size


def test_packed_sequences_give_back_every_document(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(i, words(random.Random(i), 40 * i), None) for i in range(30)] + ODD + [(950, "a<|endoftext|>b  ü\t\n 12'll", None)]
    parts: dict = {}
    for r in packing.packed_sequences(spark.createDataFrame(rows, TEXT), packing.ranks_path(), length=256).collect():
        at = 0
        for doc_id, start, length in zip(r["doc_ids"], r["starts"], r["lengths"], strict=True):
            parts.setdefault(doc_id, {})[start] = r["tokens"][at : at + length]
            at += length
        assert at == len(r["tokens"]) <= 256
    for doc_id, text, _ in rows:
        ids = [x for _, part in sorted(parts[doc_id].items()) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_surrogates_keep_form_and_tell_values_apart(spark):
    # Invented people and numbers.
    mails = [f"u{i}@a.example.com" for i in range(300)]
    rows = [(i, f"Mrs. Anna Meier{'x' * (i % 3)} wrote to {m}, {m} from 10.0.{i % 200}.7.", None) for i, m in enumerate(mails)]
    rows += [*ODD, (910, "Version 2.0, 12 apples", None), (911, "+1 (456) 555-2186 and 4041894974608795", None)]
    got = {r["doc_id"]: r for r in pii.pseudonymize(spark.createDataFrame(rows, TEXT), "key").collect()}
    found = [re.findall(r"\S+@\S+\.com", got[i]["text"]) for i in range(300)]
    assert all(a == b for a, b in found) and len({a for a, _ in found}) == 300 and not {a for a, _ in found} & set(mails)
    assert len({re.match(r"Mrs\. (\w+a) ", got[i]["text"])[1] for i in range(300)}) == 1
    assert len({got[i]["text"].split()[2] for i in range(300)}) == 3
    assert got[910]["text"] == "Version 2.0, 12 apples" and got[900]["text"] is None and got[910]["n_replaced"] == 0
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4} and 4\d{15}", got[911]["text"]) and got[911]["n_replaced"] == 2


def test_long_secrets_are_found_whole():
    # Invented secrets.
    for secret in ("aB3." * 150, "x" * 300 + "7" + "y" * 300):
        text = f"token = {secret} and password: 'nodigits' of anna@a.example.com"
        assert [(text[a:b], kind) for a, b, kind, _ in pii.entities(text)] == [(secret, "secret"), ("anna@a.example.com", "email")]
    assert [kind for _, _, kind, _ in pii.entities("token=" * 200_000 + " 10.0.0.7")] == ["ip"]


def test_every_mention_of_a_name_gets_its_surrogate(spark):
    # Invented people.
    texts = [
        "Mrs. Anna Meier called. Meier left, and MEIER wrote. The Meierhof is open.",
        "Dr. Anna Maria Schmidt and Mr. J. Smith met Prof. Dr. Jan van der Berg-Stein. Smith, Berg and Maria left.",
        "Yes, Novak: Ms. Eva Novak The Writer. The end of Novak's book, by Dr. Eva Novak.",
        "Herr O'Brien, Mr. Šimon Říha, Dr. DAS: Das",
    ]
    got = [r["text"] for r in pii.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    m = re.fullmatch(r"Mrs\. (\w+a) (\w+) called\. (\w+) left, and (\w+) wrote\. The Meierhof is open\.", got[0])
    assert m and m[2] == m[3] != "Meier" and m[4] == m[2].upper()
    m = re.fullmatch(r"Dr\. (\w+) (\w+) (\w+) and Mr\. J\. (\w+) met Prof\. Dr\. (\w+) van der (\w+)-(\w+)\. (\w+), (\w+) and (\w+) left\.", got[1])
    assert m and (m[4], m[6], m[2]) == m.group(8, 9, 10)
    assert not set(m.groups()) & {"Anna", "Maria", "Schmidt", "Smith", "Jan", "Berg", "Stein"}
    m = re.fullmatch(r"Yes, (\w+): Ms\. (\w+a) (\w+) The Writer\. The end of (\w+)'s book, by Dr\. (\w+) (\w+)\.", got[2])
    assert m and m[1] == m[3] == m[4] == m[6] != "Novak" and m[2] == m[5] != "Eva"
    assert not re.search("Brien|Šimon|Říha|(?i:das)", got[3])


def test_leaks_with_replaced_words(spark):
    draw = random.Random(5)
    item = words(draw, 30).split()
    rows, want = list(ODD), set()
    for i in range(60):
        start, replaced = draw.randrange(17), draw.randrange(5)
        own = item[start : start + 13]
        for at in draw.sample(range(13), replaced):
            own[at] = "zzz"
        rows.append((i, f"{words(draw, 5)} {', '.join(own).title()}; {words(draw, 5)}", None))
        want |= {i} if replaced <= 2 else set()
    docs = spark.createDataFrame(rows, TEXT)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    assert {r["doc_id"] for r in decontamination.contaminated(docs, benchmark).collect()} == want
    clean = decontamination.decontaminate(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(rows) - len(want)
    assert decontamination.contaminated(docs, benchmark.limit(0)).isEmpty()


def test_masks_miss_no_short_item():
    for n in range(decontamination.SHORTEST, decontamination.WINDOW):
        replaced = n - -(-n * decontamination.MATCHING // 100)
        for gone in itertools.combinations(range(n), replaced):
            assert any(not {at + i for i in m} & set(gone) for m in decontamination.masks_for(n) for at in range(n - m[-1])), (n, gone)


def test_leaks_of_short_items(spark):
    items = ["alpha beta gamma", "a b c d e f g h", "k l m n o p q r s t", "今日はとても良い天気ですね、散歩に行きましょう", "!?"]
    texts = ["so Alpha, beta gamma it is", "alpha beta delta", "x a b c zz e f g h", "x a b zz zz e f g h", "k l zz n o p zz r s t x",
             "k l zz n zz p zz r s t x", "昨日と今日はとても良い天気でした", "彼は今日はとても良い天気ですね、散歩に行くと", "!?"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert got == {(0, 0), (2, 1), (4, 2), (6, 3), (7, 3)}


def test_url_rules_match_a_plain_search(spark):
    draw = random.Random(6)
    hosts = ["org", "a.org", "b.a.org", "xa.org", "com", "A.COM", ""]
    paths = ["", "/", "/e", "/en/", "/en/1", "/en/12", "/fr"]
    rules = [("block" if draw.random() < 0.5 else "allow", h, p) for h in ("org", "a.org", "com") for p in paths[1:] if draw.random() < 0.6]
    urls = [f"http://{h}{p}{draw.choice(('', '?q=/x', '#a'))}" for h in hosts for p in paths] + [None, "", "a.org/en/", "x://y://z", "http://a.org\n/en/"]
    pages = spark.createDataFrame(list(enumerate(urls * 3)), "page_id long, url string")
    for r in url_rules.judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string")).collect():
        rest = (urls * 3)[r["page_id"]]
        rest = rest.split("://", 1)[1] if rest and "://" in rest else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, *best[1:])


def test_surrogates_of_a_full_short_form_grow(spark):
    """All 676 addresses of one form occur (made up for the test), so none is left for a surrogate of that length."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    addresses = [f"{a}@{b}.com" for a in letters for b in letters]
    got = pii.pseudonymize(spark.createDataFrame([(1, " ".join(addresses))], "doc_id long, text string"), "key").first()
    new = got["text"].split()
    assert got["n_replaced"] == len(set(new)) == 676
    assert not set(new) & set(addresses) and all(re.fullmatch(r"[a-z]+@[a-z]+\.com", n) for n in new)


def test_rows_without_an_id_and_with_a_shared_one(spark):
    """Made-up addresses and passwords."""
    rows = [(None, "write to anna@example.com"), (2**60 + 1, "write to anna@example.com"), (7, "10.1.2.3"), (7, "bob@example.com"),
            (None, None), (8, "password: correct-horse-battery"), (9, "password: forgotten again")]
    got = pii.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    assert sorted((r["doc_id"] or 0, r["n_replaced"]) for r in got) == [(0, 0), (0, 1), (7, 1), (7, 1), (8, 1), (9, 0), (2**60 + 1, 1)]
    left = " ".join(r["text"] or "" for r in got)
    assert not any(old in left for old in ("anna@", "bob@", "10.1.2.3", "correct-horse"))
    assert len({r["text"] for r in got if (r["text"] or "").startswith("write")}) == 1


def test_scores_keep_large_ids_beside_a_missing_one_and_replace_a_score(spark):
    rows = [(None, "one two", "old"), (2**60 + 1, "one two", "old"), (2**60 + 1, "one two", "old"), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    field = np.zeros(quality.FEATURES), np.zeros((2, 2))
    for scored in (quality.score_quality(docs, field), toxicity.score_toxicity(docs, toxicity.Machine())):
        assert sorted((r["doc_id"] or 0, r["score"]) for r in scored.collect()) == [(0, 0.5), (3, 0.5), (2**60 + 1, 0.5), (2**60 + 1, 0.5)]


def test_pieces_lie_in_sequences_without_gaps_or_overlap(spark):
    """Large ids beside a missing one, a repeated row, and a text that is mostly white space (made up for the test)."""
    rows = [(2**60 + 1, "one two " * 700), (None, "three"), (None, None), (5, ""), (5, ""), (6, "a" + " " * 1_000_000 + "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.token_pieces(docs, packing.ranks_path(), length=256)
    got = packing.assign_sequences(pieces.drop("ids"), 2, length=256).collect()
    assert {r["doc_id"] for r in got} == {2**60 + 1, None, 5, 6} and len(got) == pieces.count()
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in sequences.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(own))]
        assert [at for at, _ in sorted(own)] == ends[:-1] and ends[-1] <= 256
    assert sum(n * 2 > 256 for n in (sum(n for _, n in own) for own in sequences.values())) >= len(sequences) - 2
    again = packing.packed_sequences(docs, packing.ranks_path(), length=256).collect()
    assert {i for r in again for i in r["doc_ids"]} == {2**60 + 1, None, 5, 6}
    assert all(len(r["tokens"]) == sum(r["lengths"]) <= 256 for r in again)


def test_white_space_gives_the_ids_of_the_full_tokenizer():
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(packing.ranks_path().replace(".tiktoken", ".json"))
    for text in ("a" + " " * 1_000_000 + "b", "\n" * 300_000, "x \t\n  y  ", "don't <|endoftext|> 12"):
        assert packing.token_ids(text, packing.ranks_path()) == full.encode(text, add_special_tokens=False).ids


def test_leaks_match_a_search_word_by_word(spark):
    """Documents made of short pieces of the items and of random words, with some words replaced."""
    draw = random.Random(8)
    vocabulary = [f"w{a}" for a in "abcdefghijklmnopqrstuvwxyz"]
    items = [[draw.choice(vocabulary) for _ in range(n)] for n in (8, 12, 13, 14, 40, 90)]
    texts = []
    for _ in range(150):
        own = draw.choice(items)
        at = draw.randrange(len(own))
        piece = [w if draw.random() > 0.08 else "zz" for w in own[at : at + 30]]
        texts.append([draw.choice(vocabulary) for _ in range(draw.randrange(9))] + piece + [draw.choice(vocabulary) for _ in range(4)])
    want = set()
    for d, text in enumerate(texts):
        padded = [None] * 12 + text + [None] * 12
        for i, item in enumerate(items):
            size = min(13, len(item))
            for a in range(len(padded) - size + 1):
                for b in range(len(item) - size + 1):
                    same = sum(x == y for x, y in zip(padded[a : a + size], item[b : b + size], strict=True))
                    if same * 100 >= size * decontamination.MATCHING:
                        want.add((d, i, a - 12 - b))
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["start"]): r["matching"] for r in decontamination.contaminated(docs, benchmark).collect()}
    assert len(want) > 50 and set(got) == want
    for (d, i, start), matching in got.items():
        assert matching <= sum(0 <= start + n < len(texts[d]) and texts[d][start + n] == w for n, w in enumerate(items[i]))


def test_a_long_item_and_rows_without_id_or_text(spark):
    draw = random.Random(9)
    item = [f"{draw.choice('abcdefgh')}{draw.randrange(5000)}" for _ in range(20_000)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    rows = [(1, " ".join(item[9000:9040]), 0), (42, "clean", 1), (None, None, 2), (None, " ".join(item[5:30]), 3), (2, None, 4), (3, " ".join(item), 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int")
    assert {r["_id"] for r in decontamination.decontaminate(docs, benchmark).collect()} == {1, 2, 4}
    got = {r["doc_id"]: (r["start"], r["matching"]) for r in decontamination.contaminated(docs.where("_id in (0, 5)"), benchmark).collect()}
    assert got == {1: (-9000, 40), 3: (0, 20_000)}


def test_pages_without_an_id_and_with_a_shared_one(spark):
    pages = spark.createDataFrame(
        [(None, "http://a.org/x"), (None, "http://a.com/x"), (1, "http://a.org/x"), (1, "http://b.com/"), (None, None)], "page_id long, url string")
    rules = spark.createDataFrame([("block", "org", "/")], "verdict string, host string, path string")
    got = sorted((r["page_id"] or 0, r["host"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect())
    assert got == [(0, "", "allow"), (0, "a.com", "allow"), (0, "a.org", "block"), (1, "a.org", "block"), (1, "b.com", "allow")]
