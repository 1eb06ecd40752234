"""Property tests: the Spark text functions against plain-Python statements of the
same rules, over random texts built from the characters that matter."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions.text import clean, lex_tokens, lines, tokens, words

PIECES = ["a", "Z", "7", "_", " ", "  ", "\t", "\n", "\r", "\r\n", "@", "@bob", "#", "#Orvix", "|", "|||||",
          "https://x.y/a", "(", ")", ":", ".", "é", "ß", " ", "　", " ", "​", "\x1c", "\x1f",
          "'", "don't", "!", "٣", "😀"]

texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=40, max_size=60)


def expected_clean(s: str) -> str:
    # A mention, or one character that is not an ASCII letter, digit, space or tab
    # glued to a URL, becomes a space; then white-space runs collapse and ends trim.
    scrubbed = re.sub(r"@[A-Za-z0-9]+|[^0-9A-Za-z \t]\w+://\S+", " ", s)
    return " ".join(scrubbed.split())


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r.r for r in df.select("i", expr(F.col("t")).alias("r")).orderBy("i").collect()]


@settings(max_examples=6, deadline=None)
@given(texts)
def test_clean_matches_rule(spark, values):
    assert spark_values(spark, values, clean) == [expected_clean(v) for v in values]


@settings(max_examples=6, deadline=None)
@given(texts)
def test_lines_tokens_and_words_match_rules(spark, values):
    assert spark_values(spark, values, lines) == [re.split(r"\r\n|\r|\n", v) for v in values]
    assert spark_values(spark, values, tokens) == [re.split(r"\r\n|\r|\n| ", v) for v in values]
    assert spark_values(spark, values, words) == [re.findall(r"#?[^\W]+", v.lower()) for v in values]
    assert spark_values(spark, values, lambda c: lex_tokens(clean(c))) == [
        re.findall(r"[a-z']+", expected_clean(v).lower()) for v in values]
