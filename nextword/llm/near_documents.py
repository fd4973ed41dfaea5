"""Near-duplicate documents by ProbMinHash.

A document is its five-word shingles, weighted by how often each occurs. Every shingle sends arrivals of a Poisson
process with its weight as the rate; a signature register keeps the shingle that arrived first (Ertl, 2020). Two
documents agree in a register with a probability equal to their probability Jaccard similarity. Documents that
agree in a whole band of registers are candidates, and candidates are verified on their shingles.

A group of n near copies would make n squared candidates. Therefore each document is first verified against one other alone,
the most typical of all it shares a band with. Most groups become one class by that. Where a band still holds several
classes, each is verified once more against the most typical document that has one of its rarest shingles. Of the classes
left, all documents are verified that share one of their rarest shingles with a document of another class: similar ones
always do, copies that were each edited elsewhere seldom do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.jobs.tables import table_path
from nextword.llm.components import connected_components
from nextword.llm.shared import mix, saved, text_batches, word_codes
from nextword.plans.workspace import new_run_folder

WORDS = 5
BANDS, ROWS = 25, 5  # at a similarity of 0.8, one pair in 20,000 agrees in no band
SHINGLE_BITS = 44
CELLS = 1 << 20  # shingle frequencies are counted in so many cells, whatever the number of documents
BITS = tuple(f"b{i}" for i in range(8))  # 64 bits each
BLOCK = 1000  # documents of a common shingle that one task pairs with the others


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of the texts: each one's text, 44-bit hash and count, by text and hash. A text of fewer
    than five words is one shingle; one without words has none."""
    starts, codes, hashes = word_codes(texts)
    words, sizes = hashes[codes], np.diff(starts)
    at = np.arange(len(words))
    text = np.repeat(np.arange(len(texts)), sizes)
    left = starts[1:][text] - at  # words from here to the text's end
    use = (left >= WORDS) | ((at == starts[:-1][text]) & (sizes[text] < WORDS))
    at, text, left = at[use], text[use], left[use]
    value = np.zeros(len(at), np.uint64)
    for i in range(WORDS):
        inside = i < left
        value[inside] = mix(value[inside] * np.uint64(3) + words[at[inside] + i])
    key = np.sort((text.astype(np.uint64) << np.uint64(SHINGLE_BITS)) | (value >> np.uint64(64 - SHINGLE_BITS)))
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
    count = np.diff(np.append(new, len(key)))
    return (key[new] >> np.uint64(SHINGLE_BITS)).astype(np.int64), key[new] & np.uint64((1 << SHINGLE_BITS) - 1), count


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """The shingle that arrives first in each register of each text; zeros where a text has no shingles."""
    first = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    time, state = np.zeros(len(text)), mix(shingle + np.uint64(0x9E3779B97F4A7C15))
    while len(text):
        # Each shingle still running sends its next arrival to a random register.
        state = state + np.uint64(0x9E3779B97F4A7C15)
        value = mix(state)
        time = time - np.log((value >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / weight
        register = text * registers + (mix(value) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        winner[register[won]] = shingle[won]
        # A shingle later than all registers of its text can change none any more.
        last = first.reshape(texts, registers).max(1)
        run = time < last[text]
        text, shingle, weight, time, state = text[run], shingle[run], weight[run], time[run], state[run]
    return winner.reshape(texts, registers)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        text, shingle, count = shingles(batch["text"])
        found = signatures(text, shingle, count.astype(float), batch.num_rows, BANDS * ROWS)
        some = np.bincount(text, minlength=batch.num_rows) > 0
        band = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (batch.num_rows, 1))
        for i in range(ROWS):
            band = mix(band * np.uint64(3) + found.reshape(-1, BANDS, ROWS)[:, :, i])
        ends = pa.array(np.append(0, np.cumsum(some * BANDS)), pa.int32())
        bands = pa.ListArray.from_arrays(ends, pa.array(band[some].ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["t1"], batch["t2"], bands], ["doc_id", "t1", "t2", "bands"])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        text, shingle, count = shingles(batch["text"])
        ends = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
        lists = (pa.ListArray.from_arrays(ends, pa.array(x)) for x in (shingle.view(np.int64), count.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *lists], ["doc_id", "shingles", "counts"])


def probability_jaccard(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray) -> float:
    """Similarity of the shingles `a` with weights `x` and `b` with weights `y`, both sorted: the sum over common i
    of 1 / sum over j of max(x_j / x_i, y_j / y_i). It is the Jaccard similarity where all weights are equal."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    order = np.argsort(y[j] / x[i], kind="stable")
    xs, ys = x[i][order].astype(float), y[j][order].astype(float)
    ratio = ys / xs
    # For the common shingles up to this ratio x decides the maximum, for those beyond it y does.
    total = x.sum() - xs.sum() + np.cumsum(xs) + (y.sum() - ys.sum() + ys.sum() - np.cumsum(ys)) / ratio
    return float((xs / total).sum())


def verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of `pairs(a, b)` whose documents in `sets(doc_id, shingles, counts)` are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*([x.values.to_numpy() for x in batch[c]] for c in ("sa", "ca", "sb", "cb")))
            similar = [probability_jaccard(sa, ca, sb, cb) >= threshold for sa, ca, sb, cb in rows]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    side = lambda n: sets.select(F.col("doc_id").alias(n), F.col("shingles").alias(f"s{n}"), F.col("counts").alias(f"c{n}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sa", "ca", "sb", "cb").mapInArrow(check, "a long, b long")


def rarest_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """The shingles by which each of `sets(doc_id, class, shingles, counts)` can be found: shingle, class, doc, before.

    If x and y are the shares of two documents' weights that their common shingles have, then their similarity is at
    most 1 / (1/x + 1/y - 1). At `threshold` t both shares are t or more. Taken in one order for all, rarest first, the shingles
    before the first common one weigh no more than the rest; `before` is their share of the document's weight. So similar
    documents have a shingle in common that is listed for both and where `may_start` holds. Any order would do; rare
    shingles make the fewest candidates. `doc` holds the doc_id, the total weight and a bitmap for `may_be_similar`.
    """
    cell = F.explode(F.transform("shingles", lambda x: (x % CELLS).cast("int"))).alias("cell")
    table = sets.select(cell).groupBy("cell").count().toArrow()
    often = np.zeros(CELLS, np.int64)
    often[table["cell"].to_numpy()] = table["count"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(often)  # of a fixed size

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, docs, size = [[], [], []], [], []
            for doc_id, group, found, counts in zip(*(batch[c] for c in ("doc_id", "class", "shingles", "counts"))):
                found, weight = found.values.to_numpy(), counts.values.to_numpy()
                order = np.lexsort((found, shared.value[found % CELLS]))
                before = (np.cumsum(weight[order]) - weight[order]) / weight.sum() - 1e-9
                listed = before <= 1 - threshold
                for column, value in zip(rows, (found[order][listed], group.as_py(), before[listed])):
                    column.append(np.broadcast_to(value, listed.sum()))
                odd = np.bincount(found % (64 * len(BITS)), minlength=64 * len(BITS)) % 2
                docs.append([doc_id.as_py(), weight.sum(), *np.packbits(odd.astype(np.uint8)).view(np.int64)])
                size.append(listed.sum())
            docs = pa.StructArray.from_arrays([pa.array(c) for c in np.array(docs, np.int64).T], ["id", "weight", *BITS])
            shingle, group, before = (pa.array(np.concatenate(column)) for column in rows)
            yield pa.RecordBatch.from_arrays([shingle, group, docs.take(pa.array(np.repeat(np.arange(len(size)), size))), before], ["shingle", "class", "doc", "before"])

    doc = f"struct<id:long,weight:long,{','.join(f'{b}:long' for b in BITS)}>"
    return sets.select("doc_id", "class", "shingles", "counts").mapInArrow(work, f"shingle long, class long, doc {doc}, before double")


def may_start(a: F.Column, b: F.Column, threshold: float) -> F.Column:
    """False where a shingle can't be the first common one of similar documents: what comes `before` it in each, by
    share of weight, has no partner, and the rest is too little for `threshold` by the bound in `rarest_shingles`."""
    return 1 / (1 - a) + 1 / (1 - b) <= 1 + 1 / threshold + 1e-9


def may_be_similar(a: F.Column, b: F.Column, threshold: float) -> F.Column:
    """False only for documents that can't be similar by `threshold`.

    Each shingle flips one bit of its document's bitmap, so two bitmaps differ in no more bits than the documents have
    shingles of their own. By the bound on the shares x and y above, similar documents of weights v and w have at most
    v + w - t / (1 + t) * (sqrt(v) + sqrt(w)) ** 2 of these."""
    differ = sum(F.bit_count(a[bits].bitwiseXOR(b[bits])) for bits in BITS)
    roots = F.sqrt(a["weight"]) + F.sqrt(b["weight"])
    return differ <= a["weight"] + b["weight"] - threshold / (1 + threshold) * roots * roots + 1e-6


def led_classes(spoken: DataFrame, sets: DataFrame, folder: str, threshold: float) -> DataFrame:
    """Links between classes and the leading one at a rare shingle, from `spoken(shingle, class, any)`.

    At each shingle the document leads whose listed shingles most classes have. A class is compared with one leader alone,
    so that comparisons stay in proportion to the classes."""
    sizes = spoken.groupBy("shingle").agg(F.count("*").alias("size")).where("size > 1")
    several = spoken.join(sizes, "shingle").select("shingle", "class", "any", "size")
    known = several.groupBy(F.col("any.id").alias("id")).agg(F.sum("size").alias("known"))
    several = saved(several.withColumn("id", F.col("any.id")).join(known, "id"), f"{folder}/speakers")
    leader = F.struct("known", (-F.col("id")).alias("order"), F.col("any").alias("doc"), F.col("class").alias("into"))
    leaders = several.groupBy("shingle").agg(F.max(leader).alias("lead"))
    led = several.join(leaders, "shingle").where((F.col("class") != F.col("lead.into")) & may_be_similar(F.col("any"), F.col("lead.doc"), threshold))
    best = led.groupBy("class").agg(F.max(F.struct("lead.known", "lead.order", "id", "lead.doc")).alias("best"))
    return saved(verified(best.select(F.col("best.doc.id").alias("a"), F.col("best.id").alias("b")), sets, threshold), f"{folder}/links")


def pairs_between_classes(rare: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a, b) of documents in different classes that can be similar, from `rare(shingle, class, doc, before)`.

    A shingle that many documents have is dealt out in blocks, each of which meets all of these documents."""
    held = rare.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("size"))
    held = held.where("low <> high").select("shingle", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    early = F.col("before") <= 1 - 2 * threshold / (1 + threshold)  # true of one document at least where `may_start` holds
    rare = rare.join(held, "shingle").withColumn("early", early)
    x = rare.where("early").withColumn("block", F.pmod(F.xxhash64("doc.id"), "blocks")).alias("x")
    y = rare.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).alias("y")
    same = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.block") == F.col("y.block"))
    once = ~F.col("y.early") | (F.col("x.doc.id") < F.col("y.doc.id"))
    near = may_start(F.col("x.before"), F.col("y.before"), threshold) & may_be_similar(F.col("x.doc"), F.col("y.doc"), threshold)
    pairs = x.join(y, same & (F.col("x.class") != F.col("y.class")) & once & near)
    return pairs.select(F.least("x.doc.id", "y.doc.id").alias("a"), F.greatest("x.doc.id", "y.doc.id").alias("b")).distinct()


def near_duplicate_documents(docs: DataFrame, folder: str, threshold: float = 0.8) -> DataFrame:
    """The class of each of `docs(doc_id, text)`: doc_id, class_id, kept.

    A class holds the documents that links of at least `threshold` connect; its id is its smallest doc_id, which alone
    is kept. Equal texts are always of one class, empty and null ones too. Ids are taken to be unique: a repeated one has
    the first of its texts' classes. Rows without an id are their own class and kept.

    Documents that agree in a band are of one class if they are similar enough, however many share it. Of the links at the
    threshold, one in 20,000 joins documents that agree in no band; it can be missed.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = docs.where("doc_id IS NOT NULL").select("doc_id", text.alias("text"), F.xxhash64(text).alias("t1"), F.xxhash64(F.lit(1), text).alias("t2"))
    signed = saved(keys.mapInArrow(_sign, "doc_id long, t1 long, t2 long, bands array<long>"), f"{folder}/signed")
    copies = signed.groupBy("t1", "t2").agg(F.min("doc_id").alias("first"))
    copies = saved(signed.select("doc_id", "t1", "t2").join(copies, ["t1", "t2"]).select("doc_id", "first").distinct(), f"{folder}/copies")
    ones = signed.join(copies.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")
    banded = ones.select("doc_id", F.explode("bands").alias("band")).distinct()
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    buckets = saved(banded.join(shared, "band"), f"{folder}/buckets")
    # A document is typical if it shares its bands with many. Numbers are negated for the smallest of equal ones.
    typical = buckets.groupBy("doc_id").agg(F.struct(F.sum("size").alias("known"), (-F.col("doc_id")).alias("id")).alias("typical"))
    typical = saved(typical, f"{folder}/members")
    leads = buckets.join(typical, "doc_id").groupBy("band").agg(F.max("typical").alias("lead"))
    lead = buckets.join(leads, "band").groupBy("doc_id").agg((-F.max("lead")["id"]).alias("lead"))
    sets = saved(keys.select("doc_id", "text").join(typical.select("doc_id"), "doc_id").mapInArrow(_shingle_rows, "doc_id long, shingles array<long>, counts array<int>"), f"{folder}/sets")
    led = saved(verified(lead.where("doc_id <> lead").select(F.col("lead").alias("a"), F.col("doc_id").alias("b")), sets, threshold), f"{folder}/led")

    classes = typical.select("doc_id").join(led.select(F.col("b").alias("doc_id"), F.col("a").alias("lead")), "doc_id", "left")
    above = led.select(F.col("b").alias("lead"), F.col("a").alias("above"))
    classes = saved(classes.join(above, "lead", "left").select("doc_id", F.coalesce("above", "lead", "doc_id").alias("class")), f"{folder}/classes")
    apart = buckets.join(classes, "doc_id").groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    loose = buckets.join(apart.select("band"), "band").select("doc_id").distinct()
    rare = rarest_shingles(saved(sets.join(loose, "doc_id").join(classes, "doc_id"), f"{folder}/loose"), threshold)
    rare = saved(rare, f"{folder}/rare")
    # One document speaks for its class at each shingle, until the classes have met their leaders.
    spoken = saved(rare.groupBy("shingle", "class").agg(F.min("doc").alias("any")), f"{folder}/spoken")
    links = led.union(led_classes(spoken, sets, f"{folder}/leaders", threshold))
    classes = connected_components(links, f"{folder}/components").select(F.col("node").alias("first"), "component")

    # What is still apart is compared document by document.
    of = lambda end: classes.select(F.col("first").alias(end), F.col("component").alias(f"class_{end}"))
    rare = rare.withColumn("a", F.col("doc.id")).join(of("a"), "a", "left")
    rare = rare.select("shingle", F.coalesce("class_a", "a").alias("class"), "doc", "before")
    last = saved(verified(pairs_between_classes(rare, threshold), sets, threshold), f"{folder}/last")
    last = last.join(of("a"), "a", "left").join(of("b"), "b", "left")
    last = last.select(F.coalesce("class_a", "a").alias("a"), F.coalesce("class_b", "b").alias("b"))
    merged = connected_components(last, f"{folder}/merged").select(F.col("node").alias("component"), F.col("component").alias("into"))

    found = copies.join(classes, "first", "left").select("doc_id", F.coalesce("component", "first").alias("component"))
    found = found.join(merged, "component", "left").groupBy("doc_id").agg(F.min(F.coalesce("into", "component")).alias("class_id"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce(F.coalesce("class_id", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_documents(spark.read.parquet(table_path(data_dir, "documents")), new_run_folder(spark, "near_documents"))
