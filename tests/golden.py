"""A small hand-checked corpus: multi-year sums, rejected n-grams, missing counts and a tie.

The words are two-letter Hebrew strings named by capitals, in the same sort order.
"""

A = "אב"
B = "גד"
C = "הו"
D = "זח"
E = "טי"
F = "כל"


def _records(rows):
    out = []
    for i, (ngram, year, occ) in enumerate(rows):
        out.append((i, ngram, year, occ, 1, 1))
    return out


GRAM1 = _records(
    [
        (A, 1990, 6), (A, 1991, 4),
        (B, 1990, 12), (B, 1991, 8),
        (C, 1990, 9), (D, 1990, 9), (E, 1991, 40),
        ("xyz", 1990, 7),
    ]
)
GRAM2 = _records(
    [
        (f"{A} {B}", 1990, 6), (f"{A} {B}", 1991, 4),
        (f"{B} {C}", 1990, 9), (f"{B} {D}", 1990, 9),
        (f"{B} {E}", 1991, 1), (f"{B} {F}", 1990, 1), (f"{C} {E}", 1991, 2),
        (f"{A} .", 1990, 5),
    ]
)
GRAM3 = _records(
    [
        (f"{A} {B} {C}", 1990, 2), (f"{A} {B} {C}", 1991, 1),
        (f"{A} {B} {D}", 1990, 3), (f"{A} {B} {E}", 1991, 1),
        (f"{A} {B} {F}", 1990, 1), (f"{B} {C} {E}", 1991, 2),
        (f"{D} {B} {C}", 1990, 1), (f"{A} {B} !", 1990, 2),
    ]
)

# Expected rows with ties kept, in model order: (w1, w2, w3, prob with records c0, prob with tokens c0)
EXPECTED = [
    (A, B, E, 1.1480656688817081, 0.154675773918891),
    (A, B, C, 0.464704668608623, 0.3131015077302313),
    (A, B, D, 0.464704668608623, 0.3131015077302313),
    (B, C, E, 1.1172592815905238, 0.2600837478549854),
]

SCHEMA = "rec_id bigint, ngram string, year int, occurrences bigint, pages bigint, books bigint"


def frames(spark):
    return tuple(spark.createDataFrame(rows, SCHEMA) for rows in (GRAM1, GRAM2, GRAM3))
