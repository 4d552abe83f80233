"""The language network learns to tell made-up languages apart and keeps odd rows."""

import numpy as np

from stationpulse.llm import language as la

# Made-up vocabularies, one for each test language.
WORDS = {
    "xa": "the thing shall whith thro ough ing tion".split(),
    "xb": "der schlig ung nicht aucht zwisch ßen über".split(),
    "xc": "para llaño ción esta quien hombre más señora".split(),
}


def documents(count, seed):
    draw = np.random.default_rng(seed)
    rows = []
    for i in range(count):
        lang = list(WORDS)[i % 3]
        rows.append((2**60 + i, " ".join(draw.choice(WORDS[lang], draw.integers(5, 300))), lang))
    return rows


def test_held_out_accuracy(spark):
    network = la.learn_languages(spark.createDataFrame(documents(300, 1), "doc_id long, text string, lang string"), sample=240)
    assert network.languages == ["xa", "xb", "xc"]
    rows = la.identify_languages(spark.createDataFrame(documents(150, 2), "doc_id long, text string, lang string"), network).collect()
    assert len(rows) == 150
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) >= 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_all_windows_of_a_text_count(spark):
    network = la.learn_languages(spark.createDataFrame(documents(300, 1), "doc_id long, text string, lang string"), sample=240)
    text = " ".join(WORDS["xa"] * 10) + " " + " ".join(WORDS["xb"] * 200)
    found = la.identify_languages(spark.createDataFrame([(1, text)], "doc_id long, text string"), network).first()
    assert found["lang_pred"] == "xb"


def test_windows_cover_a_text():
    windows, sizes = la.cut_windows("Ab" * 300)
    assert windows.tobytes().rstrip(b"\0") == b"ab" * 300
    assert sizes.tolist() == [256, 256, 88]
    assert la.cut_windows(None)[0].shape == la.cut_windows("")[0].shape == (0, 256)


def test_odd_rows_keep_ids_and_other_columns(spark):
    learn = spark.createDataFrame([*documents(60, 1), (None, "the thing", "xa"), (3, None, "xa"), (4, "the", None)],
                                  "doc_id long, text string, lang string")
    network = la.learn_languages(learn, sample=60)
    rows = [(None, "the thing", "a"), (2**60 + 1, None, "b"), (5, "", "c"), (5, "12 ½ _-", "d"), (5, "12 ½ _-", "d"), (6, "日本語", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = la.identify_languages(docs.withColumn("_found", docs.score), network)
    assert found.columns == ["doc_id", "text", "_found", "lang_pred", "score"]
    got = {(r["doc_id"], r["text"], r["lang_pred"] == "und", r["score"] == 0) for r in found.collect()}
    assert got == {(i, t, t in (None, "", "12 ½ _-"), t in (None, "", "12 ½ _-")) for i, t, _ in rows}
    assert found.count() == len(rows)


def test_a_large_language_leaves_room_for_the_others(spark):
    """One language has far more documents than the sample; each still gives its share."""
    rows = [(i, "the thing shall", "xa") for i in range(400)] + [(1000 + i, "der schlig ung", "xb") for i in range(12)]
    network = la.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=20)
    found = la.identify_languages(spark.createDataFrame([(1, "the thing"), (2, "der schlig")], "doc_id long, text string"), network)
    assert [r["lang_pred"] for r in found.orderBy("doc_id").collect()] == ["xa", "xb"]


def test_nothing_learned_gives_the_unknown_language(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    network = la.learn_languages(empty)
    found = la.identify_languages(spark.createDataFrame([(1, "the")], "doc_id long, text string"), network).first()
    assert (found["lang_pred"], found["score"]) == ("und", 0.0)
    assert la.identify_languages(empty, network).collect() == []
