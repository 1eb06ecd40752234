"""The stages of the corpus pipeline on small tables, made up for the test."""

import random

import corpus_pipeline
from tables import write_tables

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sa", "té") for b in ("ban", "der", "fis", "gol", "hum")]


def prose(seed, n=80):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def tables(spark, texts, labels):
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    return write_tables(spark, {"documents": (rows, DOCS), "labels": (labels, LABELS)})


def test_toxic_documents_go_and_clean_ones_stay(spark):
    texts = [prose(i) + (" vile scum" if i % 4 == 0 else "") for i in range(400)] + [None, ""]
    folder = tables(spark, texts, [(i, 1, int(i % 4 == 0)) for i in range(300)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {row["doc_id"] for row in kept.collect()} == {i for i in range(402) if i % 4 or i >= 400}


def test_all_documents_stay_without_labels(spark):
    folder = tables(spark, [prose(i) for i in range(20)] + [None], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, folder).count() == 21


def test_cuts_keep_whole_characters(spark):
    passage = "é" + prose(99, 60) + "ü"
    # The last two texts share all but the first byte of a letter with the passage: ã and é differ in their second byte only.
    texts = [f"� {prose(1)} {passage}", f"� mark {prose(2)} ã{passage[1:]} � end", passage]
    docs = spark.read.parquet(f"{tables(spark, texts, [])}/documents.parquet")
    kept = {row["doc_id"]: row for row in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert kept[0]["text"] == texts[0] and 2 not in kept
    assert kept[1]["text"].startswith("� mark") and kept[1]["text"].endswith("� end") and passage[5:60] not in kept[1]["text"]
    assert kept[1]["n_chars"] == len(kept[1]["text"])


def test_whole_pipeline_packs_what_is_left(spark):
    texts = [prose(i) for i in range(60)] + [prose(3), prose(3) + " more", None]
    folder = tables(spark, texts, [(i, 1, 0) for i in range(60)])
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {row["doc_id"] for row in pieces} == {*range(60), 62}
