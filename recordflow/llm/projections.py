"""Near-duplicate vectors by sorted projection passes.

A pass gives each vector a key, the concatenated signs of its products with random
directions, and sorts by it. Similar vectors then lie close together. The order is cut
into windows, and each vector is compared with all others of its window and of the
windows beside it. Passes with other directions find what one order tears apart; they
go on, a few at a time, until they find next to no new links.

Equal vectors are merged first. Every vector knows its window in each pass, so a task
can tell which pairs an earlier pass has compared, and each link counts once without
any list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.components import connected_components
from recordflow.llm.staging import staged

#: Passes made before asking whether more are needed, and the share of new links at which they aren't.
ROUND_PASSES, FEW_NEW_LINKS = 8, 0.001
#: Signs per key.
KEY_BITS = 60
#: Vectors of a window, and windows that one task compares in a row.
WINDOW, RUN_WINDOWS = 512, 16

VECTOR_SCHEMA = "vec_id long, digest binary, vector binary"


def _matrix(vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, and the vector at length one, as doubles, with its SHA-256.

    Both are null for vectors without a direction or without an id.
    """

    def unit(vec_id: int | None, values: list[float] | None) -> bytes | None:
        if vec_id is None or not values or None in values:
            return None
        vector = np.array(values, np.float64)
        largest = np.abs(vector).max()
        if not np.isfinite(largest) or largest == 0:
            return None
        vector /= largest  # keeps squares within range
        return (vector / np.linalg.norm(vector)).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id")
            vectors = list(map(unit, ids.to_pylist(), batch.column("embedding").to_pylist()))
            digests = [v and sha256(v).digest() for v in vectors]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(digests, pa.binary()), pa.array(vectors, pa.binary())], names=["vec_id", "digest", "vector"]
            )

    return embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(run, VECTOR_SCHEMA)


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group``, the first row of each row's group, after linking the rows ``a`` with the rows ``b``."""
    while True:
        apart = group[a] != group[b]
        if not apart.any():
            return group
        a, b = a[apart], b[apart]
        group = group.copy()
        np.minimum.at(group, np.maximum(group[a], group[b]), np.minimum(group[a], group[b]))
        while (group[group] != group).any():
            group = group[group]


def _sort_keys(distinct: DataFrame, passes: range, seed: int) -> DataFrame:
    """pass, size, key and node: each vector's key in each of the passes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(KEY_BITS, dtype=np.int64)[::-1]
        for batch in batches:
            nodes, vectors = batch.column("node").to_numpy(), batch.column("vector").to_pylist()
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                matrix = _matrix([vectors[r] for r in rows])
                for number in passes:
                    directions = np.random.default_rng([seed, number, size]).standard_normal((size // 8, KEY_BITS))
                    keys = (matrix @ directions > 0) @ weights
                    same = [np.full(len(rows), value, np.int64) for value in (number, size)]
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, (*same, keys, nodes[rows]))], names=["pass", "size", "key", "node"]
                    )

    return distinct.select("node", "vector").mapInArrow(run, "pass long, size long, key long, node long")


def _windows(distinct: DataFrame, n: int, passes: range, seed: int) -> DataFrame:
    """node and new_windows: the number of each vector's window in each of the passes."""
    keys = staged(_sort_keys(distinct, passes, seed), "projection-keys")
    # The ids rise with the order and start anew in each partition, so counts give exact places.
    ordered = staged(
        keys.orderBy("pass", "size", "key", "node").select("pass", "node", F.monotonically_increasing_id().alias("at")),
        "projection-order",
    ).withColumn("part", F.shiftright("at", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").count()  # one row per partition
    starts = parts.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) - (F.col("pass") - passes.start) * n
    placed = ordered.join(starts, "part").select("node", "pass", F.floor(place / WINDOW).cast("int").alias("window"))
    return placed.groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("pass", "window")))["window"].alias("new_windows")
    )


def compare_windows(
    matrix: np.ndarray, copies: np.ndarray, windows: np.ndarray, number: int, first: int, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """Per row the copies it newly links with, and the first row that these links lead to.

    ``windows`` has each row's window in every pass. Rows are compared within the windows
    of pass ``number`` from ``first`` on, and with the window before.
    """
    links, group = np.zeros(len(matrix), np.int64), np.arange(len(matrix))
    own = windows[:, number]
    for window in range(max(first, own.min()), own.max() + 1):
        rows, earlier = np.flatnonzero(own == window), np.flatnonzero(own == window - 1)
        near = matrix[rows] @ matrix[np.concatenate([rows, earlier])].T >= least
        near[:, : len(rows)] = np.triu(near[:, : len(rows)], 1)
        a, b = np.nonzero(near)
        a, b = rows[a], np.concatenate([rows, earlier])[b]
        for past in range(number):  # an earlier pass has compared those in the same or adjacent windows
            new = np.abs(windows[a, past] - windows[b, past]) > 1
            a, b = a[new], b[new]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        group = join_groups(group, a, b)
    return links, group


def _new_links(placed: DataFrame, passes: range, least: float) -> DataFrame:
    """node, other and links: what each run of windows finds that earlier passes have not."""
    window = F.element_at("windows", F.col("pass") + 1)
    run = F.floor(window / RUN_WINDOWS)
    # The last window of a run is also compared with the first of the next.
    runs = F.when(window % RUN_WINDOWS == RUN_WINDOWS - 1, F.array(run, run + 1)).otherwise(F.array(run))
    dealt = placed.withColumn("pass", F.explode(F.array(*map(F.lit, passes)))).withColumn("run", F.explode(runs))

    def compare(rows: pa.Table) -> pa.Table:
        number, first = rows["pass"][0].as_py(), rows["run"][0].as_py() * RUN_WINDOWS
        sizes = np.array(pc.binary_length(rows["vector"]))
        windows = np.array(rows["windows"].combine_chunks().flatten()).reshape(len(rows), -1)
        nodes, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        found = []
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            matrix = _matrix(rows["vector"].take(pa.array(same)).to_pylist())
            links, group = compare_windows(matrix, copies[same], windows[same], number, first, least)
            linked = np.flatnonzero(links)
            found.append((nodes[same][linked], nodes[same][group[linked]], links[linked]))
        return pa.table(dict(zip(("node", "other", "links"), map(np.concatenate, zip(*found)))))

    return dealt.groupBy("pass", "run").applyInArrow(compare, "node long, other long, links long")


def _all_links(distinct: DataFrame, least: float, seed: int) -> DataFrame:
    """node, other and links of all passes: linked nodes, one that they lead to, and their number of links."""
    n = distinct.count()
    placed, found, total, passes = distinct.withColumn("windows", F.array().cast("array<int>")), None, 0, range(0)
    while True:
        passes = range(passes.stop, passes.stop + ROUND_PASSES)
        windows = _windows(distinct, n, passes, seed)
        placed = staged(
            placed.join(windows, "node").withColumn("windows", F.concat("windows", "new_windows")).drop("new_windows"),
            "placed-vectors",
        )
        new = staged(_new_links(placed, passes, least), "vector-links")
        found = new if found is None else found.unionByName(new)
        links = new.agg(F.sum("links")).first()[0] or 0
        total += links
        # Two adjacent windows hold the whole table, or little was left to find.
        if n <= 2 * WINDOW or links <= FEW_NEW_LINKS * total:
            return found


def near_duplicate_vectors(embeddings: DataFrame, *, least: float = 0.95, seed: int = 0) -> DataFrame:
    """Links vectors of a cosine of ``least`` or more, computed in double precision.

    Equal vectors are always linked, others as far as some pass brings them together.

    ``embeddings`` has vec_id and embedding (an array of numbers). Returns, per
    row: vec_id; n_links, the other vectors linked directly; component_id, the
    smallest vec_id that links lead to; kept, whether the vector is that one.
    Vectors that are null, empty or zero or hold null or non-finite components
    link with nothing, nor do vectors of different lengths or without an id.
    Rows that repeat a vec_id count as one vector per row.
    """
    units = staged(unit_vectors(embeddings), "unit-vectors")
    distinct = staged(
        units.where("digest is not null").groupBy("digest")
        .agg(F.first("vector").alias("vector"), F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    found = staged(_all_links(distinct, least, seed), "vector-links")
    groups = connected_components(found.select("node", "other"))
    counts = found.groupBy("node").agg(F.sum("links").alias("_links"))
    grouped = staged(
        distinct.drop("vector").join(groups, "node", "left").join(counts, "node", "left").select(
            F.col("digest").alias("_digest"),
            "first_id",
            F.coalesce("component", "node").alias("_group"),
            (F.col("copies") - 1 + F.coalesce("_links", F.lit(0))).alias("n_links"),
        ),
        "vector-groups",
    )
    firsts = staged(grouped.groupBy(F.col("_group").alias("_g")).agg(F.min("first_id").alias("component_id")), "first-ids")
    labels = staged(grouped.join(firsts, F.col("_group") == F.col("_g")).select("_digest", "n_links", "component_id"), "vector-labels")
    return (
        units.select("vec_id", "digest").join(labels, F.col("digest") == F.col("_digest"), "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
