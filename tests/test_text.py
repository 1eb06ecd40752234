from pyspark.sql import functions as F

from postpulse.functions.text import clean, hashtags, lines, tokens, words


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("r")).first().r


CLEAN_CASES = [
    ("hi @bob!", "hi !"),
    ("@news_bot: hi", "_bot: hi"),
    ("a@b.com", "a .com"),
    ("see https://ex.test/b", "see https://ex.test/b"),
    ("(https://ex.test/a) ok", "ok"),
    ("x\nhttps://ex.test/a y", "x y"),
    ("éhttps://ex.test/a y", "y"),
    ("wow!!  #ipad ok\u001c", "wow!! #ipad ok"),
    ("tab\there　ideographic", "tab here ideographic"),
    ("zero​width", "zero​width"),
    ("", ""),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame(CLEAN_CASES, "t string, want string")
    got = df.select("want", clean(F.col("t")).alias("got")).collect()
    assert [(r.got, r.want) for r in got if r.got != r.want] == []


def test_clean_null_stays_null(spark):
    assert one(spark, clean, None) is None


def test_lines_keep_empty_lines_and_split_crlf_once(spark):
    assert one(spark, lines, "a\r\n\rb\n") == ["a", "", "b", ""]
    assert one(spark, lines, "") == [""]
    assert one(spark, lines, "tab\tstays | pipes") == ["tab\tstays | pipes"]


def test_tokens_cut_lines_then_single_spaces(spark):
    assert one(spark, tokens, "a  b\nc\td") == ["a", "", "b", "c\td"]
    assert one(spark, tokens, "#Orvix #ORVIX") == ["#Orvix", "#ORVIX"]


def test_words_and_hashtags(spark):
    assert one(spark, words, "Hi #Orvix, #café_2! x") == ["hi", "#orvix", "#café_2", "x"]
    assert one(spark, hashtags, "a#dot #Dot. ##x") == ["#dot", "#dot", "#x"]
