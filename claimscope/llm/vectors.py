"""Near-duplicate embeddings: an exact range join in a metric space.

Vectors are scaled to length 1, where a cosine of at least c means a distance
of at most r = sqrt(2 - 2c).  Pivots partition the vectors of a label: each
belongs to the cell of its nearest pivot.  By the triangle inequality, a
vector within r of some member of another cell is at most r away from the
plane halfway between the two pivots, so it is copied to exactly the cells
where that holds.  Cells are then joined on their own, large ones in blocks.

Copies cost disk, so labels have few pivots, in proportion to their size.
Inside a block, where a copy is only an index, many more pivots rule out most
pairs by the same bound.  Equal vectors are one node with a count, so they
are never compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.components import connected_components
from claimscope.llm.staging import staged

# Vectors that form one block; a task compares two blocks.
BLOCK = 8192
# Vectors per pivot of a label, and about the most pivots of all labels, which every task holds.
SPREAD, MOST_PIVOTS = 16384, 256
# Vectors per pivot inside a block, vectors compared at a time, and copies in one output batch.
INNER_SPREAD, ROWS, COPIES = 32, 512, 4096


def usable(vector: str = "embedding"):
    """True for vectors that can be compared: some component, all finite, not all zero."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as rows of a matrix, scaled to length 1."""
    x = np.asarray(pc.list_flatten(column), np.float64).reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cells_in_reach(x: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each vector, and a table of the cells that may hold others within ``radius`` of it."""
    far = 2 - 2 * x @ pivots.T
    home = far.argmin(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    return home, far - far.min(axis=1, keepdims=True) <= 2 * radius * apart[home] + 1e-9


def in_cells(nodes: DataFrame, pivots: dict[tuple, np.ndarray], radius: float) -> DataFrame:
    """A row for each cell a vector belongs or is copied to; ``home`` marks its own.

    ``pivots`` are given by label and vector length; vectors without any
    share one cell.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = defaultdict(list)
            for i, key in enumerate(zip(batch.column("label").to_pylist(), batch.column("size").to_pylist())):
                places[key if key in pivots else None].append(i)
            for key, found in places.items():
                where, cells, homes = np.array(found), np.zeros(len(found), np.int32), np.ones(len(found), bool)
                if key is not None:
                    own, near = cells_in_reach(unit_vectors(batch.column("embedding").take(pa.array(where))), pivots[key], radius)
                    rows, cells = near.nonzero()
                    where, homes = where[rows], cells == own[rows]
                for i in range(0, len(where), COPIES):
                    part = slice(i, i + COPIES)
                    rows = batch.take(pa.array(where[part]))
                    added = [pa.array(cells[part].astype(np.int32)), pa.array(homes[part])]
                    yield pa.RecordBatch.from_arrays([*rows.columns, *added], [*rows.schema.names, "cell", "home"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    return nodes.mapInArrow(run, f"{schema}, cell int, home boolean")


def candidates(x: np.ndarray, y: np.ndarray, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut ``x`` into groups of rows, each with the rows of ``y`` that may lie within ``radius`` of them."""
    if not len(x):
        return
    pivots = x[::INNER_SPREAD]
    home = (x @ pivots.T).argmax(axis=1)
    _, near = cells_in_reach(y, pivots, radius)
    for cell in range(len(pivots)):
        members, others = np.flatnonzero(home == cell), np.flatnonzero(near[:, cell])
        for i in range(0, len(members), ROWS):
            yield members[i : i + ROWS], others


def joined(cells: DataFrame, cosine: float, radius: float) -> DataFrame:
    """Join each cell: links of its home vectors, and what links them.

    Returns ``high``, ``low`` (nodes in one component) and ``links`` (rows
    linked to ``high``; 0 on rows that only connect).
    """
    sizes = cells.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    numbered = cells.join(sizes, ["label", "size", "cell"])
    own, every = F.pmod(F.xxhash64("node"), F.col("blocks")), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    asking = F.transform(F.filter(every, lambda x: F.col("home")), lambda x: F.struct(own.alias("block"), x.alias("against"), F.lit(True).alias("asks")))
    # In its own block, a home vector both asks and answers.
    elsewhere = F.filter(every, lambda x: ~F.col("home") | (x != own))
    answering = F.transform(elsewhere, lambda x: F.struct(x.alias("block"), own.alias("against"), F.lit(False).alias("asks")))
    rows = numbered.select("label", "size", "cell", "node", "copies", "embedding", F.inline(F.concat(asking, answering)))

    def group(key: tuple, table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        answers = ~asks | (key[3] == key[4])
        nodes, copies, x = table.column("node").to_numpy(), table.column("copies").to_numpy(), unit_vectors(table.column("embedding"))
        first, second, weights = nodes[asks], nodes[answers], copies[answers]
        linked, counts = np.zeros((len(first), len(second)), bool), np.zeros(len(first), np.int64)
        y = x[answers]
        x = x[asks]
        for some, others in candidates(x, y, radius):
            near = (x[some] @ y[others].T >= cosine) | (first[some][:, None] == second[others])
            counts[some] = near @ weights[others]
            linked[np.ix_(some, others)] = near
        high, low = [first], [first]
        left = linked.any(axis=1)
        for start in range(len(first)):
            if not left[start]:
                continue
            rest = np.zeros(len(first), bool)
            rest[start] = True
            reached, seen = rest.copy(), np.zeros(len(second), bool)
            while rest.any():
                fresh = linked[rest].any(axis=0) & ~seen
                seen |= fresh
                rest = linked[:, fresh].any(axis=1) & ~reached
                reached |= rest
            left &= ~reached
            members = np.unique(np.concatenate([first[reached], second[seen]]))
            if len(members) > 1:
                high.append(members)
                low.append(np.full(len(members), members[0]))
        connecting = np.zeros(sum(map(len, high[1:])), np.int64)
        return pa.table({"high": np.concatenate(high), "low": np.concatenate(low), "links": np.concatenate([counts, connecting])})

    return rows.groupBy("label", "size", "cell", "block", "against").applyInArrow(group, "high long, low long, links long")


def draw_pivots(nodes: DataFrame) -> dict[tuple, np.ndarray]:
    """Pivots by label and vector length, in proportion to their number of vectors.

    Any choice gives the same links.  A lone pivot would put everything in
    one cell, so it is left out.
    """
    spread = max(SPREAD, nodes.count() // MOST_PIVOTS)
    drawn = defaultdict(list)
    for label, size, vector in nodes.where(F.pmod(F.xxhash64("node"), F.lit(spread)) == 0).select("label", "size", "embedding").collect():
        drawn[label, size].append(vector)
    return {key: unit_vectors(pa.array(found)) for key, found in drawn.items() if len(found) > 1}


def near_duplicates(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Links between vectors of one label whose cosine reaches ``cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns one row
    per vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable) and ``kept``.  A null
    label, and a vector that is null, zero or not finite, links with nothing.
    """
    rows = vectors.select("vec_id", "embedding", "label", (usable() & F.col("label").isNotNull()).alias("usable"))
    same = rows.where("usable").groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
    nodes = staged(same.withColumns({"node": F.monotonically_increasing_id(), "size": F.size("embedding")}), "vectors")
    radius = float(np.sqrt(2 - 2 * cosine))
    cells = in_cells(nodes.select("node", "label", "size", "copies", "embedding"), draw_pivots(nodes), radius)
    found = staged(joined(cells, cosine, radius), "vector-links")
    linked = connected_components(found.select("high", "low")).join(nodes.select("node", "least_id"), "node")
    least = linked.groupBy("component").agg(F.min("least_id").alias("class_id"))
    classes = linked.join(least, "component").select("node", "class_id")
    links = found.groupBy("high").agg(F.sum("links").alias("links")).withColumnRenamed("high", "node")
    judged = nodes.join(links, "node").join(classes, "node", "left")
    own = judged.select("label", "embedding", (F.col("links") - 1).alias("links"), F.coalesce("class_id", "least_id").alias("class_id"))
    result = rows.join(own.withColumn("usable", F.lit(True)), ["label", "embedding", "usable"], "left")
    component = F.when(F.col("links").isNull(), F.col("vec_id")).otherwise(F.col("class_id"))
    return result.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
