"""Reports over the next-word table and the corpora: rankings, summaries, comparisons,
evaluation and one-pass approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextword.jobs.tables import grams, records_by_order, saved_count_table, table
from nextword.operators.scoring import collapse_ties, context_summary as summarise_contexts
from nextword.plans import analysis, sketches, suggestions
from nextword.plans.model import corpus_counts, model_from_count_table
from nextword.schemas import HOT_WORD
from nextword.plans import workspace
from nextword.sources.model import scorable_model_rows



def _model(spark: SparkSession, data_dir: str, context: tuple[str, str] | None = None) -> DataFrame:
    run = workspace.new_run_folder(spark, "model_report")
    return model_from_count_table(saved_count_table(spark, data_dir, run), context=context, pairs_path=f"{run}/pairs")


def top_next_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best next words of every context of the model from saved counts."""
    return analysis.top_next_words(_model(spark, data_dir), 5)


def model_with_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the model from saved counts with its rank within its context."""
    return analysis.model_with_rank(_model(spark, data_dir))


def context_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per context: number of next words, their score total and the best next word."""
    return summarise_contexts(_model(spark, data_dir))


def next_words_for_context(spark: SparkSession, data_dir: str, w1: str = HOT_WORD, w2: str = HOT_WORD) -> DataFrame:
    """Ranked next words of one context (by default the hot word twice)."""
    return analysis.ranked_context(_model(spark, data_dir, context=(w1, w2)))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent accepted words of the 1-gram corpus."""
    uni = corpus_counts(table(spark, data_dir, "gram1_records"), 1)
    return analysis.top_words(uni.select("ngram", "cnt"), 100)


def model_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved model against the model rebuilt from saved counts: added, removed, changed."""
    old = analysis.latest_scores(collapse_ties(scorable_model_rows(table(spark, data_dir, "model_lines"))))
    return analysis.model_diff(old, _model(spark, data_dir))


def next_word_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model trained on records up to 1990, tested on the trigrams of later years."""
    return analysis.next_word_accuracy(*grams(spark, data_dir), last_train_year=1990)


def c0_mode_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contexts whose best next word changes with the token total instead of the record total."""
    return analysis.c0_mode_rank_changes(*grams(spark, data_dir), workspace.new_run_folder(spark, "rank_changes"))


def approx_distinct_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct counted trigrams (relative standard error about 0.35%)."""
    return sketches.approx_distinct_ngrams(table(spark, data_dir, "gram3_records"), 3).withColumnRenamed(
        "distinct_3grams", "distinct_trigrams"
    )


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9, 0.99 and 0.999 quantiles of the trigram counts."""
    return sketches.approx_count_quantiles(table(spark, data_dir, "gram3_records"), 3)


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent accepted words with guaranteed lower and upper count bounds."""
    return sketches.approx_top_words(table(spark, data_dir, "gram1_records"), top=100)


def yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every accepted n-gram by decade."""
    return analysis.yearly_counts(records_by_order(spark, data_dir))


def context_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How uncertain the next word is after each two-word context, ties included."""
    counts = saved_count_table(spark, data_dir, workspace.new_run_folder(spark, "context_entropy"))
    return analysis.context_entropy(model_from_count_table(counts, collapse=False))


def word_pair_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of the 2-gram corpus stand together more often than by chance."""
    return analysis.word_pair_association(corpus_counts(table(spark, data_dir, "gram2_records"), 2))


def phrase_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every context of the model from saved counts, continued word by word for as long as the model has an answer."""
    return suggestions.phrase_completions(_model(spark, data_dir), workspace.new_run_folder(spark, "phrases"))
