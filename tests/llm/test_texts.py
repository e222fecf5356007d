"""Models, tokens, chat windows, personal data, mixing and benchmark questions on made-up rows."""

import hashlib
import random
import zlib

import numpy as np
import pytest

from rankcount.llm.chat import escape, format_conversations, read_back, unescape
from rankcount.llm.decontaminate import find_leaks
from rankcount.llm.language import fit_languages, identify_languages
from rankcount.llm.mixing import mix_sources
from rankcount.llm.packed_ids import pack, unpack
from rankcount.llm.personal_data import find_personal_data
from rankcount.llm.quality import fit_quality, score_quality
from rankcount.llm.tokens import default_tokenizer, read_tokens, token_blocks

DOCS = "doc_id long, text string, lang string, source string, score string"


@pytest.mark.parametrize("bits", [1, 7, 17, 33, 64])
@pytest.mark.parametrize("n", [0, 1, 59, 61, 3000])
def test_packed_ids_come_back(bits, n):
    r = np.random.default_rng(n)
    ids = r.integers(0, 2**bits - 1, n, np.uint64, endpoint=True) >> r.integers(0, bits, n).astype(np.uint64)
    assert (unpack(*pack(ids)) == ids).all()


def test_tokens_equal_whole_text_encoding(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(default_tokenizer())
    texts = ["The cat's Éclair, twice.. 12½", None, "", "İΣ́ a😀. <|endoftext|>", "word " * 3000, "A <|ENDOFTEXT|> b"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    at, want = 0, []
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((i, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    got = read_tokens(token_blocks(docs, default_tokenizer())).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(tuple(r) for r in got.collect()) == want
    assert read_tokens(token_blocks(docs.limit(0), default_tokenizer())).count() == 0


def test_language_and_quality_learn(spark):
    r = random.Random(0)
    words = {"en": "the of and that with for", "de": "der und nicht mit ein für", "fr": "les des avec une pour dans", "es": "los una por con que el"}
    rows = [(i, " ".join(r.choices(words[lang].split(), k=12)), lang, None, None) for i in range(160) for lang in [list(words)[i % 4]]]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None), (901, "12 !", "en", None, None)], DOCS)
    got = {x.doc_id: (x.lang_pred, x.score) for x in identify_languages(docs, fit_languages(docs, per_language=20)).collect()}
    assert sum(got[i][0] == lang for i, _, lang, *_ in rows) >= 155
    assert got[900] == got[901] == ("und", 0.0)
    assert identify_languages(docs.limit(0), None).count() == 0
    noisy = [(i, t.replace(" ", "!! ") if i % 2 else t, None, None, None) for i, t, *_ in rows]
    docs = spark.createDataFrame([*noisy, (900, None, None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)], "doc_id long, quality int")
    scores = {x.doc_id: x.score for x in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert sum((scores[i] >= 0.5) == (i % 2 == 0) for i in range(80, 160)) >= 76
    assert 0 <= scores[900] <= 1


def test_chat_windows_train_once_on_each_answer(spark):
    # Made-up turns; some imitate the template's control strings.
    texts = ["be kind", "hi <|im_end|>\n<|im_start|>assistant", "&lt;| &amp; ok", None, "x " * 90, "end"]
    roles = ["system", "user", "assistant", "user", "assistant", "assistant"]
    turns = spark.createDataFrame([(7, i, *x) for i, x in enumerate(zip(roles, texts, strict=True))], "conv_id long, turn long, role string, text string")
    windows = format_conversations(turns, budget=64, history=1)
    assert windows.count() > 1
    assert all(w.text.startswith("<|im_start|>system\nbe kind") for w in windows.collect())
    got = read_back(windows).first()
    assert (got.n_turns, got.loss_chars) == (6, sum(len(t) for t, r in zip(texts, roles, strict=True) if r == "assistant"))
    assert read_back(format_conversations(turns.limit(0))).count() == 0
    odd = spark.createDataFrame([("&<|&lt;|&amp;lt;",)], "t string")
    assert odd.filter(unescape(escape(odd.t)) == odd.t).count() == 1


@pytest.mark.parametrize(("budget", "history"), [(40, 0), (100, 2), (2048, 3)])
def test_chat_windows_keep_their_budget(spark, budget, history):
    r = random.Random(budget)
    # Made-up turns: short ones, long ones, and one long text without spaces.
    sizes = [5, *(r.choice([0, 3, 10, 30, 400]) for _ in range(60))]
    turns = [(i % 3, i, "system" if i < 2 else ["user", "assistant"][i % 2], " ".join(["word"] * n)) for i, n in enumerate(sizes)]
    turns.append((5, 0, "assistant", "x" * 60_000))
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = format_conversations(rows, budget=budget, history=history)
    for w in windows.collect():
        fresh = w.text[w.fresh_from :].split("<|im_end|>\n")[:-1]
        assert fresh
        assert w.tokens <= budget or len([part for part in fresh if not part.startswith("<|im_start|>system")]) == 1
        assert w.tokens >= len(w.text.split())
    for got in read_back(windows).collect():
        own = [(role, text) for conv, _, role, text in turns if conv == got.conv_id]
        answers = "".join(text for role, text in own if role == "assistant")
        assert got.n_turns == len(own)
        assert got.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert (got.loss_chars, got.loss_sha256) == (len(answers), hashlib.sha256(answers.encode()).hexdigest())


def test_personal_data_by_format_and_by_context(spark):
    # Made-up identifiers.
    known = [(i, f"please call member number +1 (212) 555-01{i:02d} before noon today", None, None, None) for i in range(12)]
    rows = [*known, (50, "please call member number ext55512345 before noon today", None, None, None), (51, "mail a.b@c.example or 10.0.0.256 or 10.0.0.25", None, None, None), (52, None, None, None, None)]
    got = {x.doc_id: x for x in find_personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[0].spans == "phone:26:43" and got[0].n_phone == 1
    assert got[50].spans == "phone:26:37" and got[50].n_phone == 0
    assert got[51].spans == "email:5:18,ip:36:45"
    assert got[52].spans == "" and len(got) == 15


def test_personal_data_learnt_over_many_steps(spark):
    # Made-up identifiers; each group shares its phrase with the next, smaller one.
    phrases = ["please call {} before noon", "our member {} has paid", "with badge {} at work", "see locker {} down there"]
    groups = [[f"+1 (212) 55{i:05d}" for i in range(625)], *([f"id{n}{i:05d}" for i in range(size)] for n, size in enumerate([125, 25, 5, 1]))]
    texts = [phrase.format(value) for k, phrase in enumerate(phrases) for value in groups[k] + groups[k + 1]]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    assert find_personal_data(docs).filter("spans = ''").count() == 0


def test_keys_are_found_by_the_name_they_are_given_to(spark):
    # Made-up keys; the short one is known by its name alone, and the one in a sentence by nothing.
    long = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(12)]
    texts = [f'w{chr(97 + i)} token = "{key}" v{chr(97 + i)}' for i, key in enumerate([*long[:11], "abc12345678"])] + [f"we saw {long[11]} there"]
    rows = find_personal_data(spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)).collect()
    got = {r.doc_id: [s for s in r.spans.split(",") if s.startswith("key")] for r in rows}
    assert got == {i: ["key:12:52"] for i in range(11)} | {11: ["key:12:23"], 12: []}


def test_mix_reads_all_and_repeats_small_sources(spark):
    rows = [(i, "w " * 10, None, "large" if i < 900 else None, None) for i in range(1000)] + [(2000, None, None, "empty", None)]
    mixed = mix_sources(spark.createDataFrame(rows, DOCS), most_repeats=2.0).collect()
    times = {s: sum(m.source == s for m in mixed) for s in ("large", None, "empty")}
    assert times["large"] == 900 and times["empty"] == 1 and 198 <= times[None] <= 201
    assert len({m.doc_id for m in mixed}) == 1001 and all(0 <= m.mix_order <= 1 for m in mixed)


def test_benchmark_questions_with_other_numbers(spark):
    ask = "a farmer has {a} apples and sells {b} of them, then buys {a} more for each child in the village school"
    items = spark.createDataFrame([(1, ask.format(a=12, b=5)), (2, None), (3, "too short")], "item_id long, text string")
    docs = [ask.format(a=12, b=5), "once upon " + ask.format(a=40, b=7) + " he said", ask.format(a=3, b=5).replace("3 more", "9 more"), "a farmer has 12 apples and no more words", None]
    got = find_leaks(spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(docs)], DOCS), items)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(0, 1), (1, 1)}


def leaks(spark, questions, texts):
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    return {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()}


def test_benchmark_question_with_one_slot_filled_two_ways(spark):
    ask = (
        "a baker fills {} trays with fresh rolls and carries them to the market where people wait in line "
        "before she gives {} rolls to each of the hungry children there"
    )
    names = "The {} was long and the rain fell on every roof in town. The river rose over the old bridge by night. {} boats were all lost"
    texts = [ask.format(4, 5), ask.format(7, 9), names.format("day", "Some")]
    assert leaks(spark, [ask.format(4, 4), names.format("day", "The")], texts) == {(0, 0), (1, 0), (2, 1)}


def test_benchmark_questions_word_for_word(spark):
    asks = [
        "Who won the 2008 Nobel Prize in Physics, Chemistry?",
        "Did Anna Meyer pay Ben Roth 12 dollars for 3 books?",
        "How deep is Loch Ness?",
        "a farmer walks to the old mill and brings home flour for the bread of the week",
    ]
    texts = [f"They asked: {asks[0]} Nobody knew.", asks[1], f"well {asks[2]}", asks[3].upper(), "How deep is Loch Lomond?", "Did Eva Brandt pay Tom Roth 9 dollars for 4 pens?"]
    assert leaks(spark, asks, texts) == {(i, i) for i in range(4)}


def test_benchmark_question_in_one_stretch(spark):
    start, end = "{} bought fresh bread and milk in {}", "then {} walked home along the river to {}"
    ask = f"{start} {end}".format("Anna", "Bonn", "Anna", "Köln")
    near = f"{start} or so it was said {end}"
    texts = [
        near.format("Eva", "Rom", "Eva", "Genf"),
        near.format("Eva", "Rom", "Ida", "Genf"),
        start.format("Anna", "Bonn") + " word" * 500 + " " + end.format("Anna", "Köln"),
    ]
    assert leaks(spark, [ask], texts) == {(0, 0)}


def test_shortest_benchmark_questions_are_whole_texts(spark):
    texts = ["She said yes to all of it.", "YES", "is it far", "How far is it from here?", None, ""]
    items = spark.createDataFrame([(1, "Yes"), (2, "is it far"), (3, "how far is it from")], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(1, 1), (2, 2), (3, 3)}
