"""Find near-duplicate documents: an exact Jaccard join on word shingles.

Documents with the same set of shingles are collapsed first. Buckets of
min-hashes then gather possible partners into blocks, and every block is searched
with inverted lists: a partner must occur in at least T of a document's lists
(T-occurrence). As in DivideSkip, the short lists are merged to count
occurrences, and the few long ones are only probed for the documents that can
still reach T.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.batches import map_batches
from quoteflow.llm.linking import candidate_blocks, components, saved, work_cells
from quoteflow.llm.words import mix, shingles

# A linked pair stays without a common bucket with at most this probability.
MISS = 1e-8
# Min-hashes that make up a bucket. More of them keep dissimilar texts apart.
ROWS = 6
# Documents of one side of a work cell.
CHUNK_ROWS = 128


def required_overlap(a, b, percent: int):
    """Fewest common shingles of sets of sizes a and b whose Jaccard similarity reaches percent / 100."""
    return -(-percent * (a + b) // (100 + percent))


def band_count(percent: int) -> int:
    """Buckets per document for the miss probability at the threshold."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS))


class Sketcher:
    """Bucket keys of shingle sets."""

    def __init__(self, percent: int):
        self.bands = band_count(percent)
        draw = np.random.default_rng(11)
        self.factors = draw.integers(1, 2**63, self.bands * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def keys(self, own: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factors), np.uint64(2**64 - 1))
        for i in range(0, len(own), 4096):
            np.minimum(least, (own[i:i + 4096, None] * self.factors).min(0), out=least)
        key = np.arange(self.bands, dtype=np.uint64)
        for row in least.reshape(self.bands, ROWS).T:
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
        return key.view(np.int64)


def divide_skip(sets: list[np.ndarray], queries: range, percent: int, among: range):
    """Pairs (query, partner) of the sets whose similarity reaches the threshold.

    Yields each query with its partners out of `among`; a set is not its own partner.
    """
    sizes = np.array([len(s) for s in sets])
    _, values = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    begins = np.concatenate(([0], np.cumsum(sizes)))
    listed = (owners >= among.start) & (owners < among.stop)
    order = np.argsort(values[listed], kind="stable")
    members = owners[listed][order]
    bounds = np.searchsorted(values[listed][order], np.arange(values.max() + 2))
    for q in queries:
        lists = values[begins[q]:begins[q + 1]]
        lengths = bounds[lists + 1] - bounds[lists]
        lists, lengths = lists[lengths > 0], lengths[lengths > 0]
        # The smallest set that can match has percent / 100 of this one's size.
        least = -(-percent * sizes[q] // 100)
        if len(lists) < least:
            continue
        by_length = np.argsort(lengths, kind="stable")
        lists, lengths = lists[by_length], lengths[by_length]
        long = min(int(least / (0.1 * math.log2(max(lengths[-1], 2)) + 1)), int(least) - 1)
        short = len(lists) - long
        spread = np.repeat(bounds[lists[:short]] - np.concatenate(([0], np.cumsum(lengths[:short])[:-1])),
                           lengths[:short]) + np.arange(lengths[:short].sum())
        counts = np.bincount(members[spread], minlength=len(sets))
        counts[q] = 0
        found = np.flatnonzero(counts >= least - long)
        found = found[(found >= among.start) & (found < among.stop) & (found != q)]
        overlap, needed = counts[found], required_overlap(sizes[found], sizes[q], percent)
        for left, value in zip(range(long, 0, -1), lists[short:]):
            able = overlap + left >= needed
            if not able.all():
                found, overlap, needed = found[able], overlap[able], needed[able]
            if not len(found):
                break
            own = members[bounds[value]:bounds[value + 1]]
            at = np.minimum(np.searchsorted(own, found), len(own) - 1)
            overlap = overlap + (own[at] == found)
        partners = found[overlap >= needed]
        if len(partners):
            yield q, partners


def _link_cell(percent: int):
    def link(cell: pd.DataFrame) -> pd.DataFrame:
        """Links of one work cell, reduced to a spanning forest."""
        cell = cell.sort_values(["side", "node"])
        ids = cell["node"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in cell["shingles"]]
        first = int((cell["side"] == 0).sum())
        within = cell["i"].iloc[0] == cell["j"].iloc[0]
        parent = np.arange(len(ids))

        def root(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        queries, among = (range(first), range(first)) if within else (range(first), range(first, len(ids)))
        edges = []
        if len(among):
            for q, partners in divide_skip(sets, queries, percent, among):
                for p in partners:
                    a, b = root(q), root(p)
                    if a != b:
                        parent[a] = b
                        edges.append((ids[q], ids[p]))
        return pd.DataFrame(edges, columns=["a", "b"]).astype("int64")
    return link


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar texts.

    A document's set holds its distinct runs of `words` words (A-Z lower-cased,
    split at white space); a shorter text is one run. Two documents link when
    the Jaccard similarity of their sets is at least percent / 100, compared
    in whole numbers. Null, empty and blank texts have no set and link with
    nothing. Rows with a null doc_id take no part in linking; rows that repeat a
    doc_id are one document. Other columns are ignored.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links.
    """
    def start():
        sketcher = Sketcher(percent)

        def step(rows):
            out = {"doc_id": rows["doc_id"], "n_shingles": [], "set_key": [], "buckets": []}
            for text in rows["text"]:
                own = shingles(text, words)
                out["n_shingles"].append(len(own))
                # Two independent sums make a 128-bit key of the whole set.
                out["set_key"].append(np.array([own.sum(), mix(own + np.uint64(1)).sum()], "<u8").tobytes())
                out["buckets"].append(sketcher.keys(own).tolist() if len(own) else [])
            return out
        return step

    texts = docs.select("doc_id", "text")
    sketches = saved(map_batches(texts, "doc_id long, n_shingles long, set_key binary, buckets array<long>", start),
                     "jaccard")
    linked = sketches.where("n_shingles > 0 and doc_id is not null")
    firsts = saved(linked.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first")), "jaccard")
    buckets = linked.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi") \
        .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), F.explode("buckets").alias("bucket"))
    blocks = saved(candidate_blocks(buckets), "jaccard")

    def sets():
        return lambda rows: {"node": rows["node"], "shingles": [shingles(t, words).tobytes() for t in rows["text"]]}

    members = texts.withColumnRenamed("doc_id", "node").join(blocks.select("node"), "node").dropDuplicates(["node"])
    members = saved(map_batches(members, "node long, shingles binary", sets), "jaccard")
    cells = work_cells(blocks, CHUNK_ROWS).join(members, "node")
    links = cells.groupBy("component", "i", "j").applyInPandas(_link_cell(percent), "a long, b long")
    groups = saved(components(links), "jaccard")
    grouped = saved(firsts.join(groups, F.col("first") == F.col("node"), "left")
                    .select("set_key", "n_shingles", F.coalesce("component", "first").alias("component_id")), "jaccard")
    return sketches.select("doc_id", "n_shingles", "set_key").join(grouped, ["set_key", "n_shingles"], "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
