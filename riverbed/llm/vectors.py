"""Near-duplicate vectors found on a pruned neighbour graph.

Vectors of one label are dealt to clusters; those near a border also join the
cluster beyond it, so the clusters overlap.  Each cluster builds a flat graph in
which a vector keeps close neighbours that no kept neighbour already leads to
(robust pruning); a vector's lists from its clusters are joined.  Every vector is
then looked up in each cluster that can hold a vector in range of it, from the
cluster's medoid: a greedy search with a beam finds its surroundings, and as long
as it meets vectors in range it goes on through their neighbours.  A random share
of the lookups is audited against all vectors of the cluster; if one missed a
link, all are searched again with a wider beam.  Links are confirmed in double
precision.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import connected_components, stored
from riverbed.session import ship_package
from riverbed.sources.tables import read_table

MIN_COSINE = 0.98
DEGREE, BEAM, ALPHA = 24, 32, 1.2
# Beam of the first lookups; an audit that finds a missed link doubles it.
FIRST_BEAM = 8
# One lookup in so many is audited, but at least so many of each group.
AUDIT_SHARE, AUDIT_LEAST = 8, 64
# Places in a list for vectors that are led to from it whatever pruning drops.
HELD = 4
# Vectors of a cluster that one task holds; a larger cluster is split in parts
# that are all searched.
CLUSTER_ROWS = 2048
# Vectors that the cluster centres are fitted on, at most.
SAMPLE_ROWS = 20_000
# Lookups that one task makes in a part, in parts of full size.
LOOKUPS = 4
# How much of the distance between linked vectors a vector may lie from a border
# to join the cluster beyond it.
OVERLAP = 0.25


def units(vectors: list) -> list[np.ndarray | None]:
    """Each vector at length one, or None if it has no direction."""
    out = []
    for v in vectors:
        x = np.array([np.nan if c is None else c for c in v or ()], float)
        top = np.abs(x).max(initial=0.0)
        ok = len(x) and np.isfinite(x).all() and top > 0
        out.append(x / top / np.linalg.norm(x / top) + 0.0 if ok else None)
    return out


def prune(x: np.ndarray, points: np.ndarray, near: np.ndarray) -> np.ndarray:
    """For each point, up to ``DEGREE`` of its candidates ``near`` (-1: none),
    closest first, without those that a kept one is much closer to."""
    gap = np.where(near < 0, np.inf, 1 - (x[near] @ x[points][:, :, None])[:, :, 0])
    gap[near == points[:, None]] = np.inf
    order = np.argsort(gap, axis=1)
    near, gap = np.take_along_axis(near, order, 1), np.take_along_axis(gap, order, 1)
    near_x = x[near]
    between = 1 - near_x @ near_x.transpose(0, 2, 1)
    kept = np.full((len(points), DEGREE), -1)
    row, left = np.arange(len(points)), gap.copy()
    for k in range(DEGREE):
        best = left.argmin(axis=1)
        on = np.isfinite(left[row, best])
        if not on.any():
            break
        kept[on, k] = near[row, best][on]
        left[ALPHA ** 2 * between[row, best] <= gap] = np.inf
        left[row, best] = np.inf
    return kept


def search(x: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int, reach: float = np.inf,
           own: np.ndarray | None = None) -> np.ndarray:
    """Cosines of each query with the vectors its search met, -2 for the rest.

    Starts at ``start`` and, for queries that are in the graph, at their ``own``
    place (-1: not in it).
    Follows the neighbours of the ``beam`` best vectors met so far and of all
    vectors in ``reach``, until none of these is left.
    """
    found = np.full((len(queries), len(x)), -2.0, np.float32)
    found[:, start] = queries @ x[start]
    if own is not None:
        found[own >= 0, own[own >= 0]] = 1.0
    todo = found > -2
    done = np.zeros_like(todo)
    best = np.sort(found, axis=1)[:, -2:]
    best = np.hstack([np.full((len(queries), max(0, beam - best.shape[1])), -2.0, np.float32), best])
    while todo.any():
        who, at = np.divmod(np.flatnonzero(todo), len(x))
        done |= todo
        fresh = np.zeros_like(todo)
        to = graph[at]
        real = to >= 0
        fresh[np.repeat(who, real.sum(1)), to[real]] = True
        who, at = np.divmod(np.flatnonzero(fresh & (found == -2)), len(x))
        for a in range(0, len(who), 200_000):
            q, v = who[a:a + 200_000], at[a:a + 200_000]
            found[q, v] = np.einsum("ij,ij->i", queries[q], x[v])
        count = np.bincount(who, minlength=len(queries))
        new = np.full((len(queries), count.max(initial=0)), -2.0, np.float32)
        new[who, np.arange(len(who)) - np.repeat(np.cumsum(count) - count, count)] = found[who, at]
        best = np.partition(np.hstack([best, new]), -beam, axis=1)[:, -beam:]
        todo = ~done & (found >= np.minimum(np.maximum(best.min(axis=1), -1.5), reach)[:, None])
    return found


def build(x: np.ndarray) -> np.ndarray:
    """Neighbour lists (-1: none) of a graph grown by doubling batches."""
    n = len(x)
    graph, held = np.full((n, DEGREE + HELD), -1), np.zeros(n, int)
    order = np.append(medoid(x), np.delete(np.arange(n), medoid(x)))
    place = np.argsort(order)
    at = 1
    while at < n:
        new = order[at:at + min(at, 512)]
        for batch in np.array_split(new, -(-len(new) // 256)):
            met = search(x, graph, order[0], x[batch], BEAM)
            width = min(2 * BEAM, n)
            near = np.argpartition(-met, width - 1, axis=1)[:, :width]
            near[np.take_along_axis(met, near, 1) == -2] = -1
            graph[batch, :DEGREE] = prune(x, batch, near)
            # Every vector is held by the closest neighbour that has room, so all can be reached.
            for p in batch:
                room = [v for v in graph[p, :DEGREE] if v >= 0 and held[v] < HELD and place[v] < at]
                to = room[0] if room else order[:at][held[order[:at]].argmin()]
                graph[to, DEGREE + held[to]] = p
                held[to] += 1
        at += len(new)
    # Links back: each vector weighs those that chose it against its own choice.
    back, source = graph[:, :DEGREE].ravel(), np.repeat(np.arange(n), DEGREE)
    back, source = back[back >= 0], source[back >= 0]
    by = np.argsort(back, kind="stable")
    back, source = back[by], source[by]
    points, first, count = np.unique(back, return_index=True, return_counts=True)
    # A popular vector weighs its new neighbours in rounds of a bounded number.
    for a in range(0, int(count.max(initial=0)), BEAM):
        on = count > a
        column = first[on, None] + a + np.arange(BEAM)
        extra = np.where(np.arange(BEAM) + a < count[on, None], source[np.minimum(column, len(source) - 1)], -1)
        for part in np.array_split(np.arange(on.sum()), -(-on.sum() // 512)):
            who = points[on][part]
            graph[who, :DEGREE] = prune(x, who, np.hstack([graph[who, :DEGREE], extra[part]]))
    return graph


def medoid(x: np.ndarray) -> int:
    return int((x @ x.mean(0)).argmax())


def _frame(groups: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and unit vectors of a group, in the order of their ids."""
    ids = groups.column("id").to_numpy()
    order = np.argsort(ids)
    flat = groups.column("unit").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return order, flat.reshape(len(ids), -1)[order]


def _build_group(group: pa.Table) -> pa.Table:
    order, x = _frame(group)
    ids = group.column("id").to_numpy()[order]
    near = [ids[row[row >= 0]] for row in build(x.astype(np.float32))]
    return pa.table({"id": ids, "near": pa.array(near, pa.list_(pa.int64()))})


def _missed(x: np.ndarray, base: np.ndarray, own: np.ndarray, found: np.ndarray, min_cosine: float) -> bool:
    """Whether any of the vectors ``x`` has more links in ``base`` than were ``found``."""
    true = (x @ base.T >= min_cosine + 1e-12).sum(1) - (own >= 0)
    return bool((found < true).any())


def _search_group(min_cosine: float) -> Callable[[pa.Table], pa.Table]:
    def of(group: pa.Table) -> pa.Table:
        order, x = _frame(group)
        ids, n, member, home, query = (group.column(c).to_numpy()[order] for c in ("id", "n", "member", "home", "query"))
        lists = group.column("near").take(pa.array(order)).to_pylist()
        inside, asked = np.flatnonzero(member), np.flatnonzero(query)
        if not len(inside) or not len(asked):
            return pa.table({"id": ids[:0], "links": n[:0], "root": ids[:0]})
        near = [np.array(lists[i] or (), np.int64) for i in inside]
        graph = np.full((len(inside), max(1, *map(len, near))), -1)
        for row, to in enumerate(near):
            at = np.minimum(np.searchsorted(ids[inside], to), len(inside) - 1)
            at = at[ids[inside][at] == to]
            graph[row, :len(at)] = at
        base = x[inside]
        small, start = base.astype(np.float32), medoid(base)
        place = np.where(member, np.cumsum(member) - 1, -1)
        audited = np.random.default_rng(len(ids)).permutation(asked)[:max(AUDIT_LEAST, len(asked) // AUDIT_SHARE)]
        beam = FIRST_BEAM
        while True:
            links = []
            for part in np.array_split(asked, -(-len(asked) // 256)):
                met = search(small, graph, start, x[part].astype(np.float32), min(beam, len(inside)), min_cosine - 0.01, place[part])
                who, to = np.nonzero(met >= min_cosine - 1e-4)
                ok = (np.einsum("ij,ij->i", x[part[who]], base[to]) >= min_cosine) & (part[who] != inside[to])
                links.append(np.stack([part[who[ok]], inside[to[ok]]], 1))
            pairs = np.concatenate(links)
            count = np.bincount(pairs[:, 0], minlength=len(ids))
            if beam >= len(inside) or not any(_missed(x[a], base, place[a], count[a], min_cosine)
                                              for a in np.array_split(audited, -(-len(audited) // 256))):
                break
            beam *= 2
        # A link between two vectors of the group holds for both, whichever lookup met it.
        both = pairs[member[pairs[:, 0]] & query[pairs[:, 1]]]
        pairs = np.unique(np.concatenate([pairs, both[:, ::-1]]) @ [len(ids), 1])
        pairs = np.stack(np.divmod(pairs, len(ids)), 1)
        # Each vector is counted in its home alone.
        pairs = pairs[home[pairs[:, 1]]]
        root = np.arange(len(ids))
        while len(pairs):
            low = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
            new = root.copy()
            np.minimum.at(new, pairs[:, 0], low)
            np.minimum.at(new, pairs[:, 1], low)
            new = new[new]
            if (new == root).all():
                break
            root = new
        count = np.bincount(pairs[:, 0], weights=n[pairs[:, 1]], minlength=len(ids)).astype(np.int64)
        some = np.flatnonzero((count > 0) | (root != np.arange(len(ids))))
        return pa.table({"id": ids[some], "links": count[some], "root": ids[root[some]]})

    return of


def _centres(distinct: DataFrame) -> dict[str, np.ndarray]:
    """Cluster centres of each label with more vectors than a cluster holds,
    fitted on a bounded sample."""
    sizes = {(r[0], r[1]): r[2] for r in distinct.groupBy("label", F.size("unit")).count().where(F.col("count") > CLUSTER_ROWS // 2)
             .orderBy(F.desc("count")).limit(SAMPLE_ROWS // 20).collect()}
    if not sizes:
        return {}
    share = min(1.0, SAMPLE_ROWS / sum(sizes.values()))
    picked = distinct.where(F.pmod(F.xxhash64("id", F.lit("centre")), F.lit(1_000_000)) < int(share * 1_000_000)) \
        .select("label", "unit").limit(2 * SAMPLE_ROWS).toPandas()
    out = {}
    for (label, dims), count in sizes.items():
        x = [u for u in picked.unit[picked.label == label] if len(u) == dims]
        k = min(-(-2 * count // CLUSTER_ROWS), len(x) // 8)
        if k < 2:
            continue
        x = np.stack(x)
        centres = x[np.random.default_rng(1).choice(len(x), k, replace=False)]
        for _ in range(8):
            own = (x @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
            centres = np.stack([x[own == c].mean(0) if (own == c).any() else centres[c] for c in range(k)])
        out[f"{label} {dims}"] = centres
    return out


def _assign(centres: dict[str, np.ndarray], min_cosine: float) -> Callable:
    """Deals vectors to the cluster of their nearest centre, their home, and to
    those whose border is as near as a linked vector can be, where they are looked
    up.  A vector is a member of its home and of the next cluster, if very near."""
    reach = max(0.0, 2 - 2 * min_cosine) ** 0.5 + 1e-6

    def of(batches):
        for batch in batches:
            label, ids, n, unit = (c.to_pylist() for c in batch.columns)
            rows = []
            for row in zip(label, ids, n, unit, strict=True):
                c = centres.get(row[0])
                if c is None:
                    rows.append((*row, 0, True, True))
                    continue
                score = c @ np.array(row[3]) - (c ** 2).sum(1) / 2
                home = int(score.argmax())
                border = (score[home] - score) / np.maximum(np.linalg.norm(c - c[home], axis=1), 1e-9)
                border[home] = np.inf
                beyond = int(border.argmin())
                rows.append((*row, home, True, True))
                rows.extend((*row, int(k), False, bool(k == beyond and border[k] <= OVERLAP * reach)) for k in np.flatnonzero(border <= reach))
            cols = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.int32(), pa.bool_(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cols, kinds, strict=True)],
                                             names=["label", "id", "n", "unit", "cluster", "home", "joins"])
    return of


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine``.

    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable through links) and ``kept`` (it is
    that one).  Vectors without a label, null or zero vectors, and those with
    null or non-finite components link with nothing, nor do vectors of
    different length.  Exact copies are searched once and counted each.
    """
    ship_package(vectors.sparkSession)

    def normalised(batches):
        for batch in batches:
            unit = pa.array(units(batch.column(2).to_pylist()), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), unit], names=["vec_id", "label", "unit"])

    rows = stored(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("v"))
                  .mapInArrow(normalised, "vec_id long, label string, unit array<double>"), "unit-vectors")
    usable = rows.where("vec_id is not null and label is not null and unit is not null")
    distinct = stored(usable.groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")), "distinct-vectors")
    centres = _centres(distinct)
    sized = distinct.select(F.concat_ws(" ", "label", F.size("unit").cast("string")).alias("label"), "id", "n", "unit")
    dealt = stored(sized.mapInArrow(_assign(centres, min_cosine), "label string, id long, n long, unit array<double>, cluster int, home boolean, joins boolean"), "vector-clusters")
    sizes = dealt.groupBy("label", "cluster").agg(
        F.greatest(F.lit(1), F.ceil(F.count_if("joins") / (2 * CLUSTER_ROWS))).cast("int").alias("parts"),
        F.ceil(F.count("*") / (2 * CLUSTER_ROWS * LOOKUPS)).cast("int").alias("turns"))
    # A large cluster is a grid: its members in parts, and the lookups in each part in turns.
    cut = dealt.join(sizes, ["label", "cluster"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")) \
        .withColumn("turn", F.pmod(F.xxhash64("id", F.lit("turn")), F.col("turns")).cast("int"))
    near = cut.where("joins").groupBy("label", "cluster", "own").applyInArrow(_build_group, "id long, near array<long>")
    joined = near.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    asks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(p.alias("part"), F.col("turn").alias("at")))
    holds = F.when(F.col("joins"), F.transform(F.sequence(F.lit(0), F.col("turns") - 1), lambda t: F.struct(F.col("own").alias("part"), t.alias("at"))))
    placed = cut.join(stored(joined, "neighbour-lists"), "id", "left") \
        .withColumn("cell", F.explode(F.array_union(asks, F.coalesce(holds, F.array().cast("array<struct<part:int,at:int>>"))))) \
        .withColumn("member", F.col("joins") & (F.col("cell.part") == F.col("own"))) \
        .select("label", "cluster", "cell", "id", "n", "unit", "home", "member", (F.col("cell.at") == F.col("turn")).alias("query"),
                F.when(F.col("member"), F.col("near")).alias("near"))
    found = stored(placed.groupBy("label", "cluster", "cell").applyInArrow(_search_group(min_cosine), "id long, links long, root long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("u"), F.col("root").alias("v")))
    classes = distinct.join(counts, "id", "left").join(roots, distinct.id == roots.node, "left") \
        .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("root", "id").alias("root"))
    out = rows.join(classes, ["label", "unit"], "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("root", "vec_id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links of all embeddings."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]))
