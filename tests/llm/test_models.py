"""Quality and language models on held-out documents, and benchmark texts with edits."""

import random

import numpy as np
from pyspark.sql import functions as F

from rollframe.llm.decontaminate import benchmark_leaks, without_leaks
from rollframe.llm.language import characters, document_languages, even_sample, fit_language, predict_language
from rollframe.llm.quality import document_quality, fit_quality, fit_trees, score_quality


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(1).random((4000, 3)).astype(np.float32)
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    trees = fit_trees(rows[:3000], labels[:3000])
    assert ((trees.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_quality_of_held_out_documents(spark, sf001):
    scored = document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    right = scored.where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(4, 1), (6, 0), (7, None), (None, 1), (99, 1)], "doc_id long, quality int")
    scored = score_quality(odd_docs, fit_quality(odd_docs, labels))
    assert scored.where("quality_score between 0 and 1").count() == odd_docs.count()
    assert score_quality(no_docs, fit_quality(no_docs, labels)).count() == 0


def test_language_of_held_out_documents(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    guessed = document_languages(spark, sf001).join(known, "doc_id").where("held_out and lang is not null")
    assert guessed.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_characters_are_told_apart_at_any_width():
    texts = ["aé", "", "яé€", "😀a", "."]
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *[len(text.encode()) for text in texts]])
    found, bounds = characters(np.frombuffer(data, np.uint8), offsets)
    assert bounds.tolist() == np.cumsum([0, *map(len, texts)]).tolist()
    symbols = dict(zip("".join(texts), found.tolist()))
    assert found.tolist() == [symbols[c] for c in "".join(texts)] and len(set(found.tolist())) == len(set("".join(texts)))


def test_close_languages_in_another_script_are_told_apart(spark):
    # Random word lists made up for the test: most words are the same in both languages.
    shared = ["не", "на", "я", "так", "вода", "рука", "дорога", "слово", "право", "мама", "гора", "трава"]
    own = {"ru": ["и", "что", "он", "как", "это", "белый", "только"], "uk": ["і", "що", "він", "як", "це", "білий", "тільки"]}
    chance = random.Random(8)
    rows = [
        (k, " ".join(chance.choices(shared, k=8) + chance.choices(own[lang], k=4)), lang)
        for k, lang in enumerate(["ru", "uk"] * 300)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language(docs.where("doc_id < 400"))
    unseen = docs.where("doc_id >= 400").withColumn("text", F.upper("text"))
    assert predict_language(unseen, model).where("lang = lang_pred").count() >= 195


def test_copies_of_a_text_do_not_crowd_out_others(spark):
    rows = [("copy", "en")] * 2000 + [(f"text {k}", lang) for k in range(200) for lang in ("en", "de")]
    sample = even_sample(spark.createDataFrame(rows, "text string, lang string"), {"en": 201, "de": 200}, 50).collect()
    assert len(set(sample)) == len(sample) == 100 and sum(r.lang == "de" for r in sample) == 50


def test_language_of_odd_rows(odd_docs, no_docs):
    model = fit_language(odd_docs)
    rows = predict_language(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {1, 2, 3}
    assert predict_language(no_docs, model).count() == 0
    assert {r.lang_pred for r in predict_language(odd_docs, fit_language(no_docs)).collect()} == {"und"}


def test_benchmark_texts_are_found_despite_edits(spark):
    chance = random.Random(4)

    def text(words: int) -> str:
        return " ".join("".join(chance.choices("abcdefghij", k=chance.randint(2, 9))) for _ in range(words))

    items = [(key, text(30)) for key in range(20)] + [(90, None), (91, ""), (92, "ab")]
    docs = [(key, text(200)) for key in range(40)]
    for key in range(20):
        passage = items[key][1].upper().replace(" ", ",  ")
        at = len(passage) // 2
        docs.append((100 + key, f"{text(50)} {passage[:at]}x{passage[at + 1:]} {text(50)}"))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {(100 + key, key) for key in range(20)}
    assert {r.doc_id for r in without_leaks(docs, benchmark).collect()} == set(range(40))


def test_quotes_of_a_part_are_found_wherever_they_start(spark):
    chance = random.Random(5)
    words = ["".join(chance.choices("abcdefghij", k=6)) for _ in range(40)]
    quotes = [(start, f"before it {' '.join(words[start : start + 13])} after it") for start in range(28)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = spark.createDataFrame(quotes, "doc_id long, text string")
    assert {r.doc_id for r in benchmark_leaks(docs, benchmark).collect()} == set(range(28))


def test_items_are_found_despite_replaced_words(spark):
    chance = random.Random(6)

    def words(count: int) -> list[str]:
        return ["".join(chance.choices("abcdefghijklmnop", k=chance.randint(4, 8))) for _ in range(count)]

    items, docs = [], []
    for key in range(40):
        item = words(15)
        items.append((key, " ".join(item)))
        for at in chance.sample(range(15), 2):
            item[at] = words(1)[0]
        docs.append((key, " ".join(words(30) + item + words(30))))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(key, key) for key in range(40)}


def test_case_of_accented_letters_is_ignored(spark):
    item = "été où élève âgé reçût çà été où déjà âgé léger été"
    benchmark = spark.createDataFrame([(1, item), (2, "ÜBER ÄRGER ÖFTER GRÜßEN ÄPFEL ÖL ÜBEN")], "item_id long, text string")
    docs = spark.createDataFrame([(1, item.upper()), (2, "über ärger öfter grüßen äpfel öl üben")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()} == {(1, 1), (2, 2)}
    assert without_leaks(docs, benchmark).count() == 0


def test_items_without_id_and_very_short_ones(spark):
    quote = "some words that a benchmark asks for and that nobody else would write"
    items = [(None, quote), (7, "Yes!"), (8, "yes"), (None, "no"), (9, None), (9, " . ")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(1, f"before {quote} after"), (2, "YES"), (3, "yes of course"), (4, " no. "), (5, ""), (6, None), (7, "?")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {(1, None), (2, 7), (2, 8), (4, None)}
    assert {r.doc_id for r in without_leaks(docs, benchmark).collect()} == {3, 5, 6, 7}


def test_leaks_of_odd_rows(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(1, "word word word word")], "item_id long, text string")
    assert {r.doc_id for r in benchmark_leaks(odd_docs, benchmark).collect()} == {6}
    assert without_leaks(odd_docs, benchmark).count() == odd_docs.count() - 1
    assert benchmark_leaks(odd_docs, benchmark.limit(0)).count() == 0
    assert benchmark_leaks(no_docs, benchmark).count() == 0
