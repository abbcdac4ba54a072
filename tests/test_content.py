import pytest
from pyspark.sql import functions as F


def test_tokens_keep_unicode_and_drop_stop_words(spark):
    from ludex.functions.text import tokens, word_ngrams
    df = spark.createDataFrame([("free to play français 2d a sci-fi",)], "t string")
    toks = df.select(tokens(F.col("t"), ["to"]).alias("x")).first().x
    assert toks == ["free", "play", "français", "2d", "sci", "fi"]
    grams = df.select(word_ngrams(tokens(F.col("t"), ["to"]), 3).alias("g")).first().g
    assert "free play" in grams and "free play français" in grams and len(grams) == 6 + 5 + 4
