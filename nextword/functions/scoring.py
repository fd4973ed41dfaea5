"""The interpolated trigram probability, as column arithmetic.

    k(n) = (log10(n + 1) + 1) / (log10(n + 1) + 2)          k2 = k(n2), k3 = k(n3)
    prob = k3*n3/c2 + (1 - k3)*k2*n2/c1 + (1 - k3)*(1 - k2)*n1/c0

n3, n2 and n1 count the trigram, its last word pair and its last word; c2 and c1 count its
first word pair and its middle word; c0 is the corpus total. The weight k(n) moves toward
1 as a count grows, so well-attested trigrams rely on their own relative frequency and
rare ones fall back on the pair and the word. The terms are evaluated in the written order
so that results are reproducible to the last bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def interpolation_weight(n: Column | str) -> Column:
    """k(n) = (log10(n + 1) + 1) / (log10(n + 1) + 2), in [0.5, 1) for n >= 0."""
    lg = F.log10(_col(n) + 1)
    return (lg + 1) / (lg + 2)


def probability(
    c0: Column | str = "c0",
    c1: Column | str = "c1",
    n1: Column | str = "n1",
    c2: Column | str = "c2",
    n2: Column | str = "n2",
    n3: Column | str = "n3",
) -> Column:
    """Interpolated, unnormalised probability of w3 after (w1, w2); may exceed 1."""
    c0, c1, n1, c2, n2, n3 = (_col(x).cast("double") for x in (c0, c1, n1, c2, n2, n3))
    k2 = interpolation_weight(n2)
    k3 = interpolation_weight(n3)
    return k3 * n3 / c2 + (1 - k3) * k2 * n2 / c1 + (1 - k3) * (1 - k2) * n1 / c0
