"""nextword: a PySpark engine that turns n-gram corpora into a next-word prediction table.

The package reads 1-, 2- and 3-gram corpora (or derives them from prose), keeps the
n-grams whose words pass an alphabet filter, sums their occurrences over all years,
attaches to every trigram the counts of its words and word pairs, scores it with an
interpolated probability and sorts the result by two-word context, best next word first.

Layout:
    functions/  column expressions (acceptance patterns, strict number parsing, scoring)
    sources/    readers and writers of the corpus, count, component and model layouts
    operators/  DataFrame-to-DataFrame steps (filters, counts, joins, scoring, inspection)
    plans/      whole jobs built from the operators (model builds, step jobs, deliveries)
    streaming/  Structured Streaming jobs for corpus deliveries
    jobs/       one entry point per named job, taking (spark, data_dir)
"""

__all__ = ["SENTINEL", "HEBREW_LETTERS", "ANY_LETTER"]

from nextword.schemas import ANY_LETTER, HEBREW_LETTERS, SENTINEL
