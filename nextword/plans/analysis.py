"""Reports over the next-word table: rankings, summaries, comparisons and evaluation.

Rankings within a context never gather a whole context in one task: the top-k rank
uses a window whose `rank <= k` filter Spark turns into a per-partition group limit
before the shuffle, and full ranks come from a range-partitioned sort and numbering.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextword.functions.scoring import probability
from nextword.functions.text import rtrim_spaces
from nextword.operators.counting import checked_sum, corpus_total_both
from nextword.operators.filtering import filter_valid_ngrams
from nextword.operators.joins import attach_lookups, split_trigram, word_pair_counts
from nextword.operators.scoring import best_next_words, number_rows, rank_in_context, sort_model
from nextword.plans.model import build_model, corpus_counts
from nextword.plans.steps import save
from nextword.schemas import HEBREW_LETTERS


def top_next_words(model: DataFrame, k: int = 5) -> DataFrame:
    """(w1, w2, rank, w3, prob): the k best next words of every context.

    Ranked by prob descending, then w3 ascending. Each map task keeps at most k rows
    per context before the shuffle, so a context with millions of next words sends
    only k rows from each task.
    """
    w = Window.partitionBy("w1", "w2").orderBy(F.col("prob").desc(), F.col("w3").asc())
    ranked = model.select("w1", "w2", "w3", "prob", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("w1", "w2", F.col("rank").cast("int").alias("rank"), "w3", "prob")


def model_with_rank(model: DataFrame) -> DataFrame:
    """Every model row with its 1-based rank within its context."""
    ranked = rank_in_context(number_rows(sort_model(model)))
    return ranked.select("w1", "w2", "w3", "prob", "rank")


def ranked_context(model: DataFrame) -> DataFrame:
    """(w3, prob, rank) of a model already restricted to one context."""
    ordered = model.orderBy(F.col("prob").desc(), F.col("w3").asc())
    return number_rows(ordered).select("w3", "prob", F.col("pos").cast("int").alias("rank"))


def top_words(unigram_counts: DataFrame, k: int = 100) -> DataFrame:
    """(rank, ngram, cnt): the k most frequent words, cnt descending then word ascending.

    The limit runs as a per-partition top-k followed by a merge of k rows per task.
    """
    top = unigram_counts.orderBy(F.col("cnt").desc(), F.col("ngram").asc()).limit(k)
    w = Window.orderBy(F.col("cnt").desc(), F.col("ngram").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ngram", F.col("cnt").cast("bigint"))


def latest_scores(rows: DataFrame) -> DataFrame:
    """One prob per trigram (its largest) from model rows that may repeat a trigram."""
    return rows.groupBy("w1", "w2", "w3").agg(F.max("prob").alias("prob"))


def model_diff(old: DataFrame, new: DataFrame, rel_tol: float = 1e-12) -> DataFrame:
    """Trigrams added, removed or re-scored between two models (one row per trigram each).

    'changed' means |old - new| > rel_tol * |new|.
    """
    key = ["w1", "w2", "w3"]
    o = old.select(*key, F.col("prob").alias("old_prob"))
    n = new.select(*key, F.col("prob").alias("new_prob"))
    j = o.join(n, key, "full_outer")
    change = (
        F.when(F.col("old_prob").isNull(), F.lit("added"))
        .when(F.col("new_prob").isNull(), F.lit("removed"))
        .when(
            F.abs(F.col("old_prob") - F.col("new_prob")) > F.lit(rel_tol) * F.abs(F.col("new_prob")),
            F.lit("changed"),
        )
    )
    return j.select(*key, "old_prob", "new_prob", change.alias("change")).where(F.col("change").isNotNull())


def test_trigram_occurrences(gram3: DataFrame, letter: str = HEBREW_LETTERS, min_len: int = 2) -> DataFrame:
    """(w1, w2, w3, occ): accepted, well-formed trigram records summed per trigram."""
    counts = corpus_counts(gram3, 3, letter, min_len)
    return split_trigram(counts).select("w1", "w2", "w3", F.col("cnt").alias("occ"))


def next_word_accuracy(
    gram1: DataFrame, gram2: DataFrame, gram3: DataFrame, last_train_year: int = 1990
) -> DataFrame:
    """Train on records up to `last_train_year`, test the best next word on later trigrams.

    One row: test_occurrences, covered (context has a prediction), correct (prediction
    equals the next word) and accuracy = correct / test_occurrences. Records with a
    NULL year are in neither part.
    """
    train = [g.where(F.col("year") <= last_train_year) for g in (gram1, gram2, gram3)]
    predictions = best_next_words(build_model(*train, collapse=False), "predicted", "_p").drop("_p")
    test = test_trigram_occurrences(gram3.where(F.col("year") > last_train_year))
    # Contexts are many-to-one onto predictions; the left join keeps every test trigram.
    j = test.join(predictions, ["w1", "w2"], "left")
    out = j.agg(
        F.coalesce(F.sum("occ"), F.lit(0)).cast("bigint").alias("test_occurrences"),
        F.coalesce(F.sum(F.when(F.col("predicted").isNotNull(), F.col("occ"))), F.lit(0)).cast("bigint").alias("covered"),
        F.coalesce(F.sum(F.when(F.col("predicted") == F.col("w3"), F.col("occ"))), F.lit(0)).cast("bigint").alias("correct"),
    )
    return out.withColumn(
        "accuracy",
        F.when(F.col("test_occurrences") > 0, F.col("correct") / F.col("test_occurrences")),
    )


def _best(prob: Column) -> Column:
    key = F.when(prob.isNotNull(), F.struct((-prob).alias("p"), F.col("w3").alias("w")))
    return F.min_by("w3", key)


def c0_mode_rank_changes(
    gram1: DataFrame, gram2: DataFrame, gram3: DataFrame, out_dir: str, letter: str = HEBREW_LETTERS, min_len: int = 2
) -> DataFrame:
    """Contexts whose best next word differs between the record total and the token total.

    Both models share every count and join; the trigrams are scored once under each
    total in the same pass, and one partial aggregate per context picks both best words.
    Word and pair counts are put together once and saved under `out_dir`.
    """
    uni = save(corpus_counts(gram1, 1, letter, min_len), f"{out_dir}/words")
    bi = corpus_counts(gram2, 2, letter, min_len)
    tri = corpus_counts(gram3, 3, letter, min_len)
    totals = corpus_total_both(uni)
    pairs = save(word_pair_counts(uni, bi), f"{out_dir}/pairs")
    wide = attach_lookups(tri, uni, bi, how="inner", pairs=pairs, by_context=True).crossJoin(F.broadcast(totals))

    def scored(c0: str) -> Column:
        return F.when(complete_with(c0), probability(c0=c0))

    best = wide.groupBy("context").agg(
        _best(scored("c0_records")).alias("best_records"),
        _best(scored("c0_tokens")).alias("best_tokens"),
    )
    changed = best.where(
        F.col("best_records").isNotNull()
        & F.col("best_tokens").isNotNull()
        & (F.col("best_records") != F.col("best_tokens"))
    )
    word = lambda i: F.split_part("context", F.lit(" "), F.lit(i))
    return changed.select(word(1).alias("w1"), word(2).alias("w2"), "best_records", "best_tokens")


def complete_with(c0: str) -> Column:
    """Completeness of a wide row when the corpus total is column `c0`."""
    cols = ["c1", "n1", "c2", "n2", "n3"]
    cond = F.col(c0).isNotNull() & (F.col(c0) > 0)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond & (F.col("c1") > 0) & (F.col("c2") > 0)



def yearly_counts(records_by_order: dict[int, DataFrame], **filter_args) -> DataFrame:
    """(n, ngram, decade, occurrences): how the use of each accepted n-gram shifts over the decades.

    Records without a year belong to no decade; those with a missing or negative count are dropped.
    """
    parts = []
    for n, records in sorted(records_by_order.items()):
        good = filter_valid_ngrams(records.select("ngram", "year", "occurrences"), n, **filter_args)
        good = good.where(F.col("year").isNotNull() & (F.col("occurrences") >= 0))
        decade = (F.floor(F.col("year") / 10) * 10).cast("int")
        sums = good.groupBy(rtrim_spaces("ngram").alias("ngram"), decade.alias("decade"))
        sums = sums.agg(checked_sum("occurrences", "decade count").cast("bigint").alias("occurrences"))
        parts.append(sums.select(F.lit(n).alias("n"), "ngram", "decade", "occurrences"))
    return reduce(DataFrame.unionByName, parts)


def context_entropy(model: DataFrame) -> DataFrame:
    """(w1, w2, entropy): bits of the normalised next-word distribution of each context.

    With S the sum of a context's scores s, it is log2(S) - sum(s * log2(s)) / S, so a context of any size
    is one partial aggregate. It is null where all scores are 0.
    """
    part = F.when(F.col("prob") > 0, F.col("prob") * F.log2("prob")).otherwise(0.0)
    sums = model.groupBy("w1", "w2").agg(F.sum("prob").alias("s"), F.sum(part).alias("t"))
    entropy = F.when(F.col("s") > 0, F.greatest(F.lit(0.0), F.log2("s") - F.col("t") / F.col("s")))
    return sums.select("w1", "w2", entropy.alias("entropy"))


def word_pair_association(pair_counts: DataFrame) -> DataFrame:
    """(w1, w2, cnt, npmi): normalised pointwise mutual information of every pair in `pair_counts(ngram, cnt)`.

    It is 1 where neither word stands in its place without the other, 0 where they meet as often as by chance,
    and null where one pair is the whole corpus.
    """
    word = lambda i: F.split_part("ngram", F.lit(" "), F.lit(i))
    pairs = pair_counts.where("cnt > 0").select(word(1).alias("w1"), word(2).alias("w2"), "cnt")
    total = pairs.agg(F.sum("cnt").cast("double").alias("total"))
    side = lambda w, name: pairs.groupBy(w).agg(F.sum("cnt").cast("double").alias(name))
    joined = pairs.join(side("w1", "a"), "w1").join(side("w2", "b"), "w2").crossJoin(F.broadcast(total))
    npmi = F.log(F.col("cnt") / F.col("a") * F.col("total") / F.col("b")) / -F.log(F.col("cnt") / F.col("total"))
    return joined.select("w1", "w2", "cnt", F.when(F.col("cnt") < F.col("total"), npmi).alias("npmi"))
