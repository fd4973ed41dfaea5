"""Looking up counts and the long component layout, on rows made up by hand."""

from nextword.operators.components import assemble_components, concat_values
from nextword.operators.filtering import lookup_ngram
from nextword.operators.joins import join_bigram_counts, join_unigram_counts, split_trigram
from nextword.plans.model import score_counts

COUNTS = "ngram string, cnt long"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_missing_words_and_pairs_have_no_counts(spark):
    trigrams = split_trigram(spark.createDataFrame([("a b c",), ("b b d",)], "ngram string"))
    words = spark.createDataFrame([("b", 7), ("c", 2)], COUNTS)
    pairs = spark.createDataFrame([("b c", 5), ("b b", 3)], COUNTS)
    assert rows(join_unigram_counts(trigrams, words).select("ngram", "c1", "n1")) == [("a b c", 7, 2), ("b b d", 7, None)]
    assert rows(join_bigram_counts(trigrams, pairs).select("ngram", "c2", "n2")) == [("a b c", None, 5), ("b b d", 3, None)]


LONG = [("a b c", "n3", 4), ("a b c", "c0", 90), ("a b c", "c1", 7), ("a b c", "c1", 8), ("a b c ", "n3", 1)]


def test_components_of_a_trigram(spark):
    long = spark.createDataFrame(LONG, "ngram string, role string, value long")
    # A repeated role takes its greatest value; a trailing space makes another key.
    wide = {r.ngram: r for r in assemble_components(long).collect()}
    assert wide["a b c"].asDict() == {"ngram": "a b c", "c0": 90, "c1": 8, "n1": None, "c2": None, "n2": None, "n3": 4}
    assert wide["a b c "].n3 == 1 and wide["a b c "].c0 is None
    assert rows(concat_values(long)) == [("a b c", "c0\t90c1\t7c1\t8n3\t4"), ("a b c ", "n3\t1")]


def test_lookup_takes_the_key_as_it_is(spark):
    records = spark.createDataFrame([(1, "a b"), (2, "a b "), (3, "A b"), (4, "a b")], "rec_id long, ngram string")
    assert rows(lookup_ngram(records, "a b")) == [(1, "a b"), (4, "a b")] and rows(lookup_ngram(records, "a b ")) == [(2, "a b ")]


def test_saved_word_pairs_are_joined_twice_and_made_once(spark, scratch):
    words = spark.createDataFrame([("a", 4), ("b", 5), ("c", 6)], COUNTS)
    pairs = spark.createDataFrame([("a b", 2), ("b c", 3)], COUNTS)
    total = spark.createDataFrame([(15,)], "c0 long")
    trigrams = spark.createDataFrame([("a b c", 1)], COUNTS)
    saved = score_counts(words, pairs, trigrams, total, pairs_path=f"{scratch}/pairs")
    assert rows(saved) == rows(score_counts(words, pairs, trigrams, total))
    plan = saved._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 3  # both pairs and the total; the pairs' own join has been run
