"""Lexicon-driven text operators: stop words, lemmas and word polarities.

A lexicon is a table with one row per lower-case token.  Whatever its size,
each distinct text is split into words once, the words are joined to the
lexicon and gathered back in order, and the result is joined to the rows.
A word carries a 128-bit digest of its text instead of the text, so what a word
costs does not depend on how long its text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import split_words, tokenize, word_tokens


def remove_stopwords(df: DataFrame, text: str, lexicon: DataFrame, name: str | None = None) -> DataFrame:
    """Drop white-space separated words whose lower-case form is a stop word.

    Case of the other words is kept; punctuation attached to a word makes it a
    different word (``the,`` stays).  NULL text stays NULL.
    """
    return _regroup(df, text, name or text, lambda words: _without_stops(words, lexicon))


def _digest(text: str) -> Column:
    return F.unhex(F.md5(F.col(text)))


def _words(df: DataFrame, text: str, split) -> DataFrame:
    """(_d, _p, _tok): the words of each distinct text, with its digest and their place."""
    texts = df.select(_digest(text).alias("_d"), F.col(text).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    return texts.select("_d", F.posexplode(split("_t")).alias("_p", "_tok"))


def _without_stops(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    stops = lexicon.where(F.col("stop")).select(F.col("token").alias("_w")).distinct()
    return words.join(stops, F.lower("_tok") == F.col("_w"), "left_anti")


def _regroup(df: DataFrame, text: str, name: str, transform) -> DataFrame:
    """Change the white-space separated words of each distinct text by ``transform`` and join them again."""
    gathered = transform(_words(df, text, split_words)).groupBy("_d").agg(
        F.array_sort(F.collect_list(F.struct("_p", "_tok"))).alias("_a")
    )
    joined = F.array_join(F.transform("_a", lambda s: s["_tok"]), " ")
    value = F.when(F.col(text).isNotNull(), F.coalesce(joined, F.lit("")))
    return df.join(gathered, _digest(text) == F.col("_d"), "left").withColumn(name, value).drop("_d", "_a")


def prepare_text(df: DataFrame, text: str, lexicon: DataFrame, name: str = "prepared") -> DataFrame:
    """Stop-word removal, tokens, lemmas, rejoined with single spaces.

    No token spans white space, so each remaining word is cut into tokens on its own.
    """
    lemmas = lexicon.select(F.col("token").alias("_w"), F.col("lemma").alias("_lemma"))

    def tokens(words):
        parts = _without_stops(words, lexicon).select("_d", "_p", F.posexplode(tokenize("_tok")).alias("_q", "_tok"))
        return parts.join(lemmas, F.lower("_tok") == F.col("_w"), "left").select(
            "_d", F.struct("_p", "_q").alias("_p"), F.coalesce("_lemma", "_tok").alias("_tok")
        )

    return _regroup(df, text, name, tokens)


def polarity_score(df: DataFrame, text: str, lexicon: DataFrame, name: str = "score") -> DataFrame:
    """Sum of lexicon polarities over the word tokens of the lower-cased text.

    Tokens without a polarity add 0; NULL text gives a NULL score.
    """
    polar = lexicon.where(F.col("polarity").isNotNull()).select(F.col("token").alias("_w"), "polarity")
    words = _words(df, text, word_tokens)
    sums = words.join(polar, F.col("_tok") == F.col("_w")).groupBy("_d").agg(F.sum("polarity").alias("_s"))
    score = F.when(F.col(text).isNotNull(), F.coalesce("_s", F.lit(0.0)))
    return df.join(sums, _digest(text) == F.col("_d"), "left").withColumn(name, score).drop("_d", "_s")


def label_sentiment(score: Column, threshold: float = 0.0) -> Column:
    """positive above ``threshold``, negative below ``-threshold``, else neutral."""
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score > threshold, F.lit("positive"))
        .when(score < -threshold, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )
