"""Near duplicates among embeddings: every pair with cosine at or above a threshold.

Equal vectors are joined into one class first. The classes are cut into tiles along their
first principal component, and a tile meets only tiles near enough for a link. Within two
tiles, products are summed over the leading principal dimensions first. The rest can add at
most the product of the two remaining norms, so most pairs are out after a quarter of the
dimensions. Pairs at the edge of the threshold are measured again on the given vectors.

Vectors that are null, zero, or hold null or non-finite components link with nothing, and
nor do vectors of different lengths. Every row is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.llm.components import connected_components
from seawake.llm.tables import written

ROWS = 1024


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """An orthogonal basis, the direction of greatest energy first."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1]


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose cosine reaches ``least``."""
    norm_a, norm_b = np.sqrt((a * a).sum(1)), np.sqrt((b * b).sum(1))
    x, y = a @ axes / norm_a[:, None], b @ axes / norm_b[:, None]
    size, slack = x.shape[1], 1e-9
    edge = max(1, size // 4)
    rest = lambda z, at: np.sqrt((z[:, at:] ** 2).sum(1))
    partial = x[:, :edge] @ y[:, :edge].T
    i, j = np.nonzero(partial + np.outer(rest(x, edge), rest(y, edge)) >= least - slack)
    if len(i) > partial.size // 8:
        partial += x[:, edge:] @ y[:, edge:].T
        i, j = np.nonzero(partial >= least - slack)
        cosine = partial[i, j]
    else:
        cosine = partial[i, j]
        while edge < size and len(i):
            after = min(size, 2 * edge)
            cosine = cosine + np.einsum("ij,ij->i", x[i, edge:after], y[j, edge:after])
            edge = after
            open_ = cosine + rest(x, edge)[i] * rest(y, edge)[j] >= least - slack
            i, j, cosine = i[open_], j[open_], cosine[open_]
    close = np.flatnonzero(np.abs(cosine - least) < slack)
    keep = np.ones(len(i), bool)
    for k in close:
        u, v = a[i[k]], b[j[k]]
        keep[k] = u @ v / np.sqrt((u @ u) * (v @ v)) >= least
    return i[keep], j[keep]


def _lowest_reachable(i: np.ndarray, j: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each local node the smallest id that the given links reach."""
    low = ids.copy()
    while True:
        before, both = low.copy(), np.minimum(low[i], low[j])
        np.minimum.at(low, i, both)
        np.minimum.at(low, j, both)
        if (low == before).all():
            return low


def _compare(own: dict, other: dict, axes: np.ndarray, least: float) -> Iterator[tuple]:
    """Per block of rows: ids with links, the number of their links, and a link that keeps them connected."""
    same = own["tile"] == other["tile"]
    size = len(axes)
    load = lambda t: (np.frombuffer(t["ids"], np.int64), np.frombuffer(t["copies"], np.int64),
                      np.frombuffer(t["vectors"], np.float64).reshape(-1, size))
    (ids, copies, a), (ids_b, copies_b, b) = load(own), load(other)
    for first in range(0, len(a), ROWS):
        for second in range(first if same else 0, len(b), ROWS):
            i, j = linked_pairs(a[first:first + ROWS], b[second:second + ROWS], axes, least)
            if same and first == second:
                i, j = i[i < j], j[i < j]
            if not len(i):
                continue
            left, right = ids[first:first + ROWS], ids_b[second:second + ROWS]
            nodes, place = np.unique(np.concatenate([left[i], right[j]]), return_inverse=True)
            u, v = place[:len(i)], place[len(i):]
            links = (np.bincount(u, copies_b[second:second + ROWS][j], len(nodes))
                     + np.bincount(v, copies[first:first + ROWS][i], len(nodes)))
            yield nodes, links.astype(np.int64), _lowest_reachable(u, v, nodes)


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95,
                 tile_rows: int = 4096, sample_rows: int = 10_000) -> DataFrame:
    """One row per vector: its id, ``n_links`` and ``component_id``, the smallest id reachable.

    The principal axes come from a sample of at most ``sample_rows`` vectors, and the tiles'
    edges are approximate quantiles over all. Both affect speed only, never the links.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    double = F.transform(vector_col, lambda x: x.cast("double"))
    whole = F.coalesce(~F.exists(vector_col, bad) & F.exists(vector_col, lambda x: x != 0), F.lit(False))
    usable = vectors.select(F.col(id_col).alias("id"), double.alias("vector")).where(whole)
    classes = written(usable.groupBy("vector").agg(F.min("id").alias("head"), F.count("*").alias("copies")), "vectors")
    links = None
    for row in classes.groupBy(F.size("vector").alias("size")).count().where("count > 1").collect():
        tables = _tile_links(classes.where(F.size("vector") == row["size"]), row["count"], row["size"], least,
                             tile_rows, sample_rows)
        links = tables if links is None else links.unionByName(tables)
    heads = classes.withColumns({"linked": F.lit(0).cast("long"), "component": F.col("head")})
    if links is not None:
        links = written(links, "vector-links")
        groups = connected_components(links.select(F.col("node").alias("a"), F.col("low").alias("b")))
        heads = (classes.join(links.groupBy("node").agg(F.sum("n").alias("linked")), F.col("head") == F.col("node"), "left")
                 .drop("node").join(groups, F.col("head") == F.col("node"), "left")
                 .withColumns({"linked": F.coalesce("linked", F.lit(0)), "component": F.coalesce("component", "head")}))
    found = usable.join(heads.select("vector", "linked", "copies", "component"), "vector").select(
        "id", (F.col("linked") + F.col("copies") - 1).alias("n_links"), F.col("component").alias("component_id"))
    alone = vectors.where(~whole).select(F.col(id_col).alias("id"), F.lit(0).cast("long").alias("n_links"),
                                         F.col(id_col).alias("component_id"))
    return found.unionByName(alone).withColumnRenamed("id", id_col)


def _tile_links(classes: DataFrame, count: int, size: int, least: float, tile_rows: int, sample_rows: int) -> DataFrame:
    tiles = -(-count // tile_rows)
    sample = np.array([r[0] for r in classes.select("vector").orderBy(F.xxhash64("head")).limit(sample_rows).collect()])
    axes = principal_axes(sample)

    def leading(vectors: pa.Array) -> np.ndarray:
        x = vectors.flatten().to_numpy().reshape(-1, size)
        return x @ axes[:, 0] / np.sqrt((x * x).sum(1))

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(leading(batch.column(0)))], ["first"])

    edges = np.array(classes.select("vector").mapInArrow(lead, "first double").approxQuantile(
        "first", [i / tiles for i in range(1, tiles)], 1 / (16 * tiles)) if tiles > 1 else [])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = leading(batch.column(2))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.searchsorted(edges, first, side="right")),
                                              pa.array(first)], ["head", "copies", "vector", "tile", "first"])

    def pack(table: pa.Table) -> pa.Table:
        flat = lambda c: table.column(c).combine_chunks()
        first = flat("first").to_numpy()
        return pa.table({"tile": table.column("tile").slice(0, 1), "low": [first.min()], "high": [first.max()],
                         "ids": [flat("head").to_numpy().tobytes()], "copies": [flat("copies").to_numpy().tobytes()],
                         "vectors": [flat("vector").flatten().to_numpy().tobytes()]})

    placed = classes.select("head", "copies", "vector").mapInArrow(
        place, "head bigint, copies bigint, vector array<double>, tile bigint, first double")
    packed = written(placed.groupBy("tile").applyInArrow(
        pack, "tile bigint, low double, high double, ids binary, copies binary, vectors binary"), "tiles")
    # Each tile meets itself and the half of the others that follow it in a circle.
    ahead = F.sequence(F.lit(0), F.lit(tiles // 2))
    own = packed.select(F.struct("*").alias("own"), F.explode(ahead).alias("step")).where(
        (F.lit(tiles % 2 == 1) | (F.col("step") < tiles // 2) | (F.col("own.tile") < tiles // 2)))
    own = own.withColumn("meets", (F.col("own.tile") + F.col("step")) % tiles)
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-9
    other = packed.select(F.struct("*").alias("other"), F.col("tile").alias("meets"))
    near = ((F.col("own.low") <= F.col("other.high") + reach) & (F.col("other.low") <= F.col("own.high") + reach))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                for found in _compare(batch.column(0)[row].as_py(), batch.column(1)[row].as_py(), axes, least):
                    yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["node", "n", "low"])

    return own.join(other, "meets").where(near).select("own", "other").mapInArrow(compare, "node bigint, n bigint, low bigint")


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """All vectors with links, groups, and which one of each group stays."""
    return link_vectors(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))
