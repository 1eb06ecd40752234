"""Language models against a plain byte-by-byte coder, and predictions on texts that were not learned from."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from postpulse.llm import language
from postpulse.llm.language import identify_languages, learn_languages

SCHEMA = "doc_id long, text string, lang string, score string"


def symbols(text):
    """The bytes as the models see them: lower case, one space for each run of other ASCII characters."""
    folded = "".join(c.lower() if ord(c) > 127 or c.isalpha() else " " for c in text)
    joined = " ".join(part for part in folded.split(" ") if part)
    return (joined + " " * (folded.endswith(" ") and joined != "")).encode()


def plain_bits(texts, text, order):
    """Bits for ``text`` by escape to ever shorter contexts, with statistics of ``texts`` of one language."""
    follows = {}
    for known in texts:
        data = b"\0" * order + symbols(known)
        for i in range(order, len(data)):
            for size in range(order + 1):
                follows.setdefault(data[i - size:i], Counter())[data[i]] += 1
    bits, data = 0.0, b"\0" * order + symbols(text)
    for i in range(order, len(data)):
        for size in range(order, -2, -1):
            if size < 0:
                bits += 8
                break
            after = follows.get(data[i - size:i])
            if after is None:
                continue
            whole = sum(after.values()) + len(after)
            if data[i] in after:
                bits -= math.log2(after[data[i]] / whole)
                break
            bits -= math.log2(len(after) / whole)
    return bits


TEXTS = {"aa": ["the cat sat. On the mat", "ten cats", "", "Thé tea é"], "bb": ["der hut tut gut!!", "Der  Tee", "thut"]}


@pytest.mark.parametrize("piece", [7, 1 << 17])
def test_code_lengths_equal_plain_coder(spark, monkeypatch, piece):
    rows = [(i, text, lang, None) for lang, texts in TEXTS.items() for i, text in enumerate(texts)]
    model = learn_languages(spark.createDataFrame(rows, SCHEMA), order=3)
    monkeypatch.setattr(language, "SLICE", piece)
    wanted = ["the hut", "", "Zebra ñ the tea  ", None, "x", "  der cat", "é", "1 2 3"]
    found = model.code_lengths(pa.array(wanted))
    for text, bits in zip(wanted, found):
        for i, lang in enumerate(model.languages):
            share = len(TEXTS[lang]) / 7
            assert bits[i] == pytest.approx(plain_bits(TEXTS[lang], text or "", 3) - math.log2(share), rel=1e-5)


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(5)
    parts = {"aa": ["lo", "mi", "ra", "té"], "bb": ["sch", "ung", "er", "ick"], "cc": ["ко", "та", "ни", "ре"]}

    def text(lang, words):
        return " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(words))

    learned = [(i, text(lang, 30), lang, None) for i, lang in enumerate(list(parts) * 20)]
    learned += [(100, None, "aa", None), (101, "lomi", None, None), (102, "", "bb", None)]
    model = learn_languages(spark.createDataFrame(learned, SCHEMA))
    asked = [(i, text(lang, rng.choice([2, 5, 60])), lang, "old") for i, lang in enumerate(list(parts) * 20)]
    asked += [(200, None, "und", ""), (201, "", "und", ""), (202, "12 ... !", "und", ""), (203, text("bb", 60_000), "bb", "")]
    found = identify_languages(spark.createDataFrame(asked, SCHEMA), model).collect()
    assert len(found) == len(asked) and all(0 <= row["score"] <= 1 for row in found)
    assert [row["doc_id"] for row in found if row["lang"] != row["lang_pred"]] == []


def test_fewer_strings_within_the_bound(spark):
    rows = [(i, text, lang, None) for lang, texts in TEXTS.items() for i, text in enumerate(texts * 5)]
    model = learn_languages(spark.createDataFrame(rows, SCHEMA), cells=60)
    assert sum(tree.costs.size for tree in model.trees) <= 60
    assert model.code_lengths(pa.array(["der hut"])).argmin() == 1


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert learn_languages(empty) is None
    found = identify_languages(spark.createDataFrame([(1, "some text", None, None)], SCHEMA), None).collect()
    assert [(row["lang_pred"], row["score"]) for row in found] == [("und", 0.0)]
