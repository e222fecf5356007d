"""Stages from raw documents to token blocks on made-up rows."""

from corpus_pipeline import known_language, mixed, one_of_similar, packed

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_unlabelled_documents_stay(spark):
    rows = [(1, "plain words", None, "a", 11), (2, "12 !", None, "a", 4), (3, None, None, "a", 0)]
    got = known_language(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert [(r.doc_id, r.lang) for r in got] == [(1, None)]


def test_token_blocks_follow_the_mix(spark):
    rows = [(i, "word " * 10, "en", "large" if i < 300 else "small", 50) for i in range(400)]
    mix = mixed(spark, spark.createDataFrame(rows, DOCS), "").cache()
    blocks = packed(spark, mix, "").orderBy("part", "block").collect()
    ids = [i for b in blocks for i in b.doc_ids]
    assert ids == [r.doc_id for r in mix.orderBy("mix_order", "doc_id").collect()]
    share = sum(i >= 300 for i in ids) / len(ids)
    assert all(abs(sum(i >= 300 for i in ids[a : a + 100]) / 100 - share) < 0.2 for a in range(0, len(ids) - 99, 100))


def test_rows_loaded_twice_stay_once(spark):
    rows = [(1, "some plain words in a row here", "en", "a", 30), (2, "nothing like the others at all", "en", "a", 30)]
    got = one_of_similar(spark, spark.createDataFrame(rows * 2, DOCS), "").collect()
    assert sorted(r.doc_id for r in got) == [1, 2]
