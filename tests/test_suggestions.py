"""Suggested words and completed phrases; the rows are made up for the tests."""

from nextword.plans.suggestions import phrase_completions, suggest_next_words


def test_phrases_end_at_unknown_pairs_and_repetitions(spark, scratch):
    rows = [
        ("a", "a", "a", 0.5),  # repeats itself at once
        ("b", "c", "d", 0.1), ("b", "c", "e", 0.9),  # the better word wins
        ("c", "e", "f", 0.2), ("c", "e", "g", 0.2),  # the smaller word wins
        ("x", "y", "z", 1.0), ("y", "z", "x", 1.0), ("z", "x", "y", 1.0),  # a circle
        ("w", "x", "y", 1.0),  # leads into it
    ]
    model = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, prob double")
    found = {f"{r.w1} {r.w2}": r.completion for r in phrase_completions(model, scratch).collect()}
    assert found == {
        "a a": "a", "b c": "e f", "c e": "f", "x y": "z x y", "y z": "x y z", "z x": "y z x", "w x": "y z x y",
    }


def test_a_long_phrase_and_an_empty_model(spark, scratch):
    schema = "w1 string, w2 string, w3 string, prob double"
    chain = spark.createDataFrame([(f"v{i}", f"v{i + 1}", f"v{i + 2}", 1.0) for i in range(21)], schema)
    found = {r.w1: r.completion for r in phrase_completions(chain, f"{scratch}/a").collect()}
    assert found == {f"v{i}": " ".join(f"v{j}" for j in range(i + 2, 23)) for i in range(21)}
    assert phrase_completions(chain.limit(0), f"{scratch}/b").count() == 0


def test_suggestions_fall_back_to_shorter_contexts(spark):
    counts = [
        (1, "@6xrY~", 100), (1, "a", 5), (1, "b", 9), (1, "c", 9), (1, "d", 2),
        (2, "a b", 4), (2, "b c", 2), (2, "b d", 3), (2, "b a", 3), (3, "a b c", 2),
    ]
    saved = spark.createDataFrame(counts, "order_n int, ngram string, cnt long")
    contexts = spark.createDataFrame([("a", "b"), ("d", "b"), ("a", "d")], "w1 string, w2 string")
    found = {tuple(r) for r in suggest_next_words(contexts, saved).collect()}
    assert found == {("a", "b", "c", 3), ("d", "b", "a", 2), ("a", "d", "b", 1)}
    none = suggest_next_words(contexts, saved.limit(0)).collect()
    assert {(r.next_word, r.level) for r in none} == {(None, None)} and len(none) == 3
