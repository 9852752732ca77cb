"""Languages of text without spaces."""

import tracemalloc

import pyarrow as pa

from rentlake.llm.languages import _pieces_in, _vocabulary, identify_languages, learn_languages
from rentlake.llm.tokens import rank_file
from rentlake.llm.words import split_words


def test_whole_words_count(spark):
    same = "日本語の文章" * 8  # invented: both languages begin alike, and only the end of a long run tells
    docs = spark.createDataFrame([("a", same + "かきくけこ"), ("b", same + "さしすせそ")] * 3, "lang string, text string")
    identify = identify_languages(learn_languages(docs))
    found = docs.select("lang", identify("text")["lang_pred"].alias("found"), identify("text")["score"].alias("score")).collect()
    assert all(r.lang == r.found and r.score > 0.9 for r in found)


def test_spaces_and_signs_of_any_script_end_words(spark):
    docs = spark.createDataFrame([("a", "eins zwei drei"), ("b", "one two three")] * 3, "lang string, text string")
    identify = identify_languages(learn_languages(docs))
    scores = spark.createDataFrame([("one two",), ("one\u00a0two",), ("«one…two»",)], "text string").select(identify("text")["score"]).distinct()
    assert scores.count() == 1


def test_memory_follows_the_words_asked_for():
    """A word that fills a long text costs no more than the word."""
    words, vocabulary = split_words(pa.array(["again " * 300_000])), _vocabulary(rank_file())
    one = words.starts[:1], words.stops[:1]
    expected = _pieces_in(split_words(pa.array(["again"])), *one, vocabulary)
    tracemalloc.start()
    found = _pieces_in(words, *one, vocabulary)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [x.tolist() for x in found] == [x.tolist() for x in expected] and len(found[0])
    assert peak < 8_000_000
