"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles. A document's sketch is its smallest values. Documents
that share one of their very smallest values meet in that value's inverted list, where the
smallest values of the union of two sketches estimate their similarity; and what passes is
confirmed on the full shingle sets. Only links that connect documents leave a task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import components, meeting, saved, spanning_links, table, whole_groups
from tripflow.llm.shingles import shingle_sets, slices

SKETCH = 64  # values kept of each document
HEAD = 24  # of these, the smallest; two documents with a similarity of 0.8 share fewer than 9 of them about once in a million times
LISTED = 16  # of the head, how many get an inverted list: heads that share 9 values share one of any 16 picked in the same order
COMMON = 1_000  # heads that hold a value before it counts as common and is listed last
BLOCK_SHINGLES = 1_000_000  # shingles compared in one task
BLOCK_SKETCHES = 2_000  # sketches compared in one task
SMALL = 8  # sketches of a list that are compared together with other lists
LIST = ["value", "low", "high"]  # what names a block of an inverted list
BLOCK = ["cluster", "low", "high"]  # what names a block of a cluster
NONE = np.uint64(2**64 - 1)


def _sketches(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, prints, sketches = [], [], []
            for values in shingle_sets(batch.column("text"), width):
                sizes.append(len(values))
                prints.append((int(values.sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(values))))
                sketches.append(values[:SKETCH].view(np.int64))
            ends = np.cumsum([0] + [len(s) for s in sketches]).astype(np.int32)
            a, b = np.array(prints, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            flat = np.concatenate(sketches) if sketches else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(a), pa.array(b), pa.ListArray.from_arrays(ends, flat)],
                ["doc_id", "n_shingles", "total", "parity", "sketch"],
            )

    return sketch


def union_estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of the sketches in each row of ``a`` and ``b``, which end in NONE.

    Of the smallest values of the two sketches' union, the share that lies in both.
    """
    both = np.sort(np.concatenate([a, b], axis=1), axis=1)
    common = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != NONE)
    rank = np.arange(common.shape[1]) - (np.cumsum(common, axis=1) - common)
    union = (both != NONE).sum(axis=1) - common.sum(axis=1)
    return (common & (rank < a.shape[1])).sum(axis=1) / np.clip(union, 1, a.shape[1])


def _padded(sketches: pa.ChunkedArray) -> np.ndarray:
    lists = sketches.combine_chunks()
    values = np.full((len(lists), SKETCH), NONE)
    values[np.arange(SKETCH) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy().view(np.uint64)
    return values


def _similar_sketches(similarity: float):
    """Links that connect the sketches of each list, from rows sorted by list."""
    # Five standard deviations below the wanted similarity, so that the estimate loses no link.
    least = similarity - 5 * (similarity * (1 - similarity) / SKETCH) ** 0.5

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for met, starts in whole_groups(batches, *LIST):
            ids, sizes, values = met["doc"].to_numpy(), met["n_shingles"].to_numpy(), _padded(met["sketch"])
            lengths = np.diff(np.append(starts, len(met)))
            group = np.repeat(np.arange(len(lengths)), lengths)

            def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                hit = np.minimum(sizes[a], sizes[b]) >= similarity * np.maximum(sizes[a], sizes[b])
                hit[hit] = union_estimate(values[a[hit]], values[b[hit]]) >= least
                return hit

            small = np.flatnonzero(lengths[group] <= SMALL)
            for step in range(1, SMALL):
                a, b = small[:-step], small[step:]
                a, b = a[group[a] == group[b]], b[group[a] == group[b]]
                hit = linked(a, b)
                yield pa.RecordBatch.from_arrays([pa.array(ids[a[hit]]), pa.array(ids[b[hit]])], ["a", "b"])
            for i in np.flatnonzero(lengths > SMALL):
                at = np.arange(starts[i], starts[i] + lengths[i])
                yield from spanning_links(ids[at], lambda i, others: linked(np.full(len(others), at[i]), at[others])).to_batches()

    return find


def _similar_sets(width: int, percent: int):
    def find(group: pa.Table) -> pa.Table:
        ids = group["doc"].to_numpy()
        sets = list(shingle_sets(group["text"].combine_chunks(), width))
        sizes = np.array([len(s) for s in sets])

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            near = 100 * np.minimum(sizes[i], sizes[others]) >= percent * np.maximum(sizes[i], sizes[others])
            hit = np.zeros(len(others), bool)
            if near.any():
                flat = np.concatenate([sets[j] for j in others[near]])
                same = sets[i][np.minimum(np.searchsorted(sets[i], flat), sizes[i] - 1)] == flat
                ends = np.cumsum(sizes[others[near]])
                both = np.add.reduceat(same, ends - sizes[others[near]], dtype=np.int64)
                hit[near] = 100 * both >= percent * (sizes[i] + sizes[others[near]] - both)
            return hit

        return spanning_links(ids, linked)

    return find


def listed_values(texts: DataFrame) -> DataFrame:
    """The values of each text (doc, sketch) that get an inverted list: doc, value.

    Passages that very many documents share would give lists as long as the table, of documents
    that have little else in common. So common values come last in the order in which all texts
    pick theirs, and only a text made up of them to more than a third lists any.
    """
    heads = texts.select("doc", F.slice("sketch", 1, HEAD).alias("head"))
    values = heads.select("doc", F.explode("head").alias("value"))
    common = values.groupBy("value").count().where(F.col("count") > COMMON).select("value")
    held = values.join(common, "value").groupBy("doc").agg(F.collect_list("value").alias("common"))
    last = F.coalesce("common", F.array().cast("array<long>"))
    ordered = F.concat(F.array_except("head", last), F.array_intersect("head", last))
    return heads.join(held, "doc", "left").select("doc", F.explode(F.slice(ordered, 1, LISTED)).alias("value"))


def _numbers(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def with_pivots(members: DataFrame) -> DataFrame:
    """Deal each member (doc) of a cluster to one of its ``blocks``, and the cluster's ``pivot`` to all.

    Near copies link with the pivot wherever they lie, so that a group of any size is mostly
    joined up by reading each of its texts once.
    """
    own = F.pmod(F.xxhash64("doc"), F.col("blocks"))
    return members.where("doc <> pivot").select("cluster", F.lit(0).cast("long").alias("low"), own.alias("high"), "doc").union(
        members.where("doc = pivot").select("cluster", F.lit(0).cast("long"), _numbers(F.col("blocks")), "doc")
    )


def with_strays(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Deal out the clusters of several blocks that fall apart into several ``groups`` (node, component).

    Strays are the members outside the largest group. Each meets every other member of its cluster
    in some block; members of the largest group need not meet again.
    """
    grouped = members.where("blocks > 1").join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn(
        "component", F.coalesce("component", "doc")
    )
    core = grouped.groupBy("cluster", "component").count().groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("core"))
    grouped = saved(grouped.join(core, "cluster"))
    strays = grouped.where("component <> core")
    rows = strays.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("stray_blocks"))
    own, stray = F.pmod(F.xxhash64("doc"), F.col("blocks")), F.pmod(F.xxhash64("doc"), F.col("stray_blocks"))
    strays, others = strays.join(rows, "cluster"), grouped.where("component = core").join(rows, "cluster")
    # Rows of the grid are blocks of strays; its columns are blocks of the others, then those of strays.
    return (
        others.select("cluster", _numbers(F.col("stray_blocks")).alias("low"), own.alias("high"), "doc")
        .union(strays.select("cluster", stray, _numbers(F.col("blocks") + F.col("stray_blocks")), "doc"))
        .union(strays.select("cluster", _numbers(F.col("stray_blocks")), F.col("blocks") + stray, "doc"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) whose word shingles overlap.

    Two documents link if the intersection of their sets of ``width``-word shingles is at least
    ``percent`` percent of the union. Returns for each row doc_id, n_shingles (size of its set),
    component_id (smallest doc_id reachable by links, its own included) and kept (whether it is
    that document). Documents with fewer words have one shingle, all their words. Null and empty
    texts have none and link with nothing. Rows that repeat a doc_id count as one document; a
    null doc_id gives a null component and is kept. Other columns of ``docs`` are ignored.
    """
    sketched = saved(
        docs.select("doc_id", "text").mapInArrow(
            _sketches(width), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, total long, parity long, sketch array<long>"
        )
    )
    same = ["n_shingles", "total", "parity"]
    texts = sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("doc"), F.first("sketch").alias("sketch")
    )
    texts = saved(texts)
    met = meeting(saved(listed_values(texts)), BLOCK_SKETCHES).join(texts.drop("total", "parity"), "doc").repartition(*LIST).sortWithinPartitions(*LIST)
    kind = f"a {dict(texts.dtypes)['doc']}, b {dict(texts.dtypes)['doc']}"
    clusters = components(met.mapInArrow(_similar_sketches(percent / 100), kind))

    members = clusters.select(F.col("node").alias("doc"), F.col("component").alias("cluster")).join(texts.select("doc", "n_shingles"), "doc")
    sizes = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"), F.min("doc").alias("pivot"))
    members = saved(members.join(sizes, "cluster"))

    def confirmed(dealt: DataFrame) -> DataFrame:
        whole = docs.select(F.col("doc_id").alias("doc"), "text").join(dealt, "doc")
        return whole.select(*BLOCK, "doc", "text").groupBy(*BLOCK).applyInArrow(_similar_sets(width, percent), kind)

    links = saved(confirmed(with_pivots(members)))
    if not members.where("blocks > 1").isEmpty():
        links = links.union(confirmed(with_strays(members, components(links))))
    groups = components(links)

    grouped = texts.join(groups, texts["doc"] == groups["node"], "left").select(*same, F.coalesce("component", "doc").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketched.drop("sketch").join(grouped, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by their 4-word shingles."""
    return near_duplicates(table(spark, folder, "documents", "doc_id", "text"), width=4)
