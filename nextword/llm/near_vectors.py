"""Near-duplicate embeddings by an inverted multi-index.

Each half of a vector has a codebook of its own; their product is a grid of cells (Babenko and Lempitsky, 2012).
A vector lives in the cell of its nearest codes and visits the cells nearest to it, walking the two sorted lists
of distances together, until the cells left are too far for the target recall. Pairs that meet in a cell are
verified exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.jobs.tables import table_path
from nextword.llm.components import connected_components
from nextword.llm.shared import saved
from nextword.llm.vectors import matrix, sample, unit, usable
from nextword.plans.workspace import new_run_folder

PER_CELL = 512  # vectors that a cell holds on average
BLOCK = 2048  # vectors of one cell that a task holds at most, twice


def _distances(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ codes.T + (codes * codes).sum(1), 0)


class MultiIndex:
    """Codebooks of both halves, trained on a sample, and how far a vector has to walk."""

    def __init__(self, rows: np.ndarray, codes: int, threshold: float, recall: float, seed: int = 5):
        rng, rows = np.random.default_rng(seed), unit(rows)
        self.middle = rows.shape[1] // 2
        self.books = []
        for half in self.halves(rows):
            book = half[rng.choice(len(half), codes, replace=len(half) < codes)]
            for _ in range(12):
                nearest = _distances(half, book).argmin(1)
                size = np.bincount(nearest, minlength=codes)
                sums = np.stack([np.bincount(nearest, column, codes) for column in half.T], 1) if half.shape[1] else book
                book = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], book)
            self.books.append(book)
        # Put a neighbour at the threshold beside each sampled vector; the walk has to reach nearly all of them.
        away = rng.normal(size=rows.shape)
        away -= (away * rows).sum(1, keepdims=True) * rows
        size = np.sqrt((away * away).sum(1, keepdims=True))
        near = unit(threshold * rows + np.sqrt(1 - threshold**2) * np.divide(away, size, out=np.zeros_like(away), where=size > 0))
        from_row, from_near = self.distances(rows), self.distances(near)
        here, there = self.home(from_row), self.home(from_near)
        far = np.where((here > there)[:, None], self.costs(from_row, there), self.costs(from_near, here))
        self.margin = 1.05 * float(np.quantile(far, recall))

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, : self.middle], x[:, self.middle :]

    def distances(self, x: np.ndarray) -> list[np.ndarray]:
        return [_distances(half, book) for half, book in zip(self.halves(x), self.books)]

    def home(self, distances: list[np.ndarray]) -> np.ndarray:
        return distances[0].argmin(1) * len(self.books[1]) + distances[1].argmin(1)

    def costs(self, distances: list[np.ndarray], cells: np.ndarray) -> np.ndarray:
        """How much farther each row's given cell is than its own."""
        at = np.divmod(cells, len(self.books[1]))
        return sum(np.take_along_axis(d, c[:, None], 1) - d.min(1, keepdims=True) for d, c in zip(distances, at))

    def visits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the cells they visit, their own first. Of two neighbours' cells only the lower one is
        their meeting place, so a row doesn't visit cells above its own."""
        first, second = self.distances(x)
        home, order = self.home([first, second]), [np.argsort(d, 1) for d in (first, second)]
        near, far = (np.take_along_axis(d, o, 1) for d, o in zip((first, second), order))
        rest = self.margin + near[:, :1] + far[:, :1]
        rows, cells = [np.arange(len(x))], [home]
        for step in range(near.shape[1]):
            reach = rest - near[:, step : step + 1]
            row, column = np.nonzero(far <= reach)
            if not len(row):
                break
            cell = order[0][row, step] * len(self.books[1]) + order[1][row, column]
            lower = cell < home[row]
            rows.append(row[lower])
            cells.append(cell[lower])
        return np.concatenate(rows), np.concatenate(cells)


def _roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row of either side reaches through the links between them."""
    most = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right, most).min(1, initial=most))
        new_right = np.minimum(right, np.where(linked.T, new_left, most).min(1, initial=most))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def compare_block(rows: pa.Table, threshold: float) -> pa.Table:
    """Verify the pairs of a cell's block `one` of residents and its block `other`, or all else in `one` if that is the same:
    per vector its links here, and whom it is tied to. Two visitors of a cell meet elsewhere."""
    ids, copies = (rows[c].to_numpy() for c in ("vec_id", "copies"))
    x, lives, block = unit(matrix(rows["embedding"].combine_chunks())), rows["lives"].to_numpy(zero_copy_only=False), rows["block"].to_numpy()
    one, other = rows["one"][0].as_py(), rows["other"][0].as_py()
    left, right = np.flatnonzero(lives & (block == one)), np.flatnonzero(block == other)
    linked = x[left] @ x[right].T >= threshold
    linked &= left[:, None] != right
    links = np.zeros(len(ids), np.int64)
    links[left] = linked @ copies[right]
    # Pairs of two residents of one block stand on both sides already.
    links[right] += np.where((one == other) & lives[right], 0, copies[left] @ linked)
    root = ids.copy()
    root_left, root_right = _roots(linked, ids[left], ids[right])
    root[right] = root_right
    root[left] = np.minimum(root[left], root_left)
    some = links > 0
    return pa.table({"a": ids[some], "b": root[some], "links": links[some]})


def near_duplicate_vectors(vectors: DataFrame, folder: str, threshold: float = 0.95, recall: float = 0.999, most: int = 20_000) -> DataFrame:
    """Link `vectors(vec_id, embedding)` with a cosine of `threshold` or more: vec_id, n_links, component_id, kept.

    Codebooks and walking distance are fitted on up to `most` vectors. Equal vectors are compared as one and
    counted as many. Of each component the smallest vec_id is kept. Vectors without a direction, and those with a
    null id, link with nothing and are kept. Ids are taken to be unique: a repeated row counts as one more vector.
    """
    good = usable(vectors)
    classes = saved(good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), f"{folder}/classes")
    number = classes.count()
    every = vectors.select("vec_id")
    if not number:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    codes = int(np.clip(round((number / PER_CELL) ** 0.5), 1, 1024))
    index = classes.sparkSession.sparkContext.broadcast(MultiIndex(sample(classes, most), codes, threshold, recall))  # of a bounded size

    def place(batches):
        for batch in batches:
            row, cell = index.value.visits(unit(matrix(batch["embedding"])))
            lives = np.arange(len(row)) < batch.num_rows
            found = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(cell), pa.array(lives)], [*batch.schema.names, "cell", "lives"])

    places = classes.select("vec_id", "copies", "embedding").mapInArrow(place, "vec_id long, copies long, embedding array<float>, cell long, lives boolean")
    places = saved(places, f"{folder}/places")
    # A crowded cell is compared block by block, each block of residents with itself and every other block.
    live = F.count_if("lives")
    crowded = F.count("*") > BLOCK
    blocks = places.groupBy("cell").agg(
        F.when(crowded, F.ceil(live / BLOCK)).otherwise(1).alias("homes"), F.when(crowded, F.ceil((F.count("*") - live) / BLOCK)).otherwise(0).alias("visits"), live.alias("live")
    )
    spread = places.join(blocks.where("live > 0"), "cell")
    own = F.xxhash64("vec_id")
    alone = F.col("lives") | (F.col("visits") == 0)
    spread = spread.withColumn("block", F.when(alone, F.pmod(own, "homes")).otherwise(F.col("homes") + F.pmod(own, F.greatest("visits", F.lit(1)))))
    last = F.when(alone, F.col("homes") + F.col("visits")).otherwise(F.col("homes")) - 1
    spread = spread.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))).alias("with"))
    spread = spread.select("vec_id", "copies", "embedding", "lives", "block", "cell", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"))
    links = spread.groupBy("cell", "one", "other").applyInArrow(lambda rows: compare_block(rows, threshold), "a long, b long, links long")
    links = saved(links, f"{folder}/links")
    component = connected_components(links, f"{folder}/components").withColumnRenamed("node", "class")
    linked = links.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    members = good.join(classes.select("embedding", F.col("vec_id").alias("class"), "copies"), "embedding")
    found = members.join(linked, "class", "left").join(component, "class", "left").groupBy("vec_id").agg(
        F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.min(F.coalesce("component", "class")).alias("component_id")
    )
    return every.join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings, whatever their labels."""
    return near_duplicate_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), new_run_folder(spark, "near_vectors"))
