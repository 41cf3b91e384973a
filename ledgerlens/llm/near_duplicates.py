"""Near-duplicate documents by SimHash, without comparing all pairs.

A document's fingerprint has 64 bits; two documents are near duplicates if their fingerprints differ in at most
``MAX_BITS`` bits, and a group is everything that such links reach. The search is exact, by the generalised pigeonhole
principle. The bits are dealt to parts, each part ``i`` gets a threshold ``t_i``, and the sum of all ``t_i + 1`` is
``MAX_BITS + 1``. Then two fingerprints within ``MAX_BITS`` agree in some part up to its threshold. Bits that tend to
go together share a part, and the thresholds are those with the fewest expected candidates, counted over the whole
corpus.

Exact copies share a fingerprint and are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import reusable, spread, written
from .corpus import corpus_table, free_name, slices

SHINGLE = 3
MAX_BITS = 3
PARTS = 3
#: Fingerprints that one task compares with each other at once.
CELL = 2048
#: What a probe of the index costs, in compared pairs.
PROBE_COST = 4.0
DOC_ID = "cast(doc_id as long)"


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    Only A-Z are lower-cased, and words end at ASCII white space, which is what ``bytes`` methods do. A bit is set if
    more than half of the shingles' hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    counts, step = np.zeros(64, np.int64), 1 << 16
    for at in range(0, total, step):
        some = words[at:at + step + shingle - 1]
        runs = list(map(b" ".join, zip(*[some[i:] for i in range(min(shingle, len(some)))])))
        counts += bit_counts(np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.uint64, len(runs)))
    return int.from_bytes(np.packbits(counts * 2 > total, bitorder="little").tobytes(), "little")


#: For each byte value, its eight bits as eight one-byte lanes of a 64-bit number, so that one addition counts all eight.
LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").copy().view(np.uint64)[:, 0]


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set; a lane holds up to 255."""
    lanes = LANES[hashes.view(np.uint8).reshape(-1, 8)]
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
    return sums.view(np.uint8).sum(axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, key: str = DOC_ID) -> DataFrame:
    """``doc_id`` (the expression ``key``) and ``bits`` (the fingerprint as a long) for every row; a NULL text counts as
    empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = np.array([simhash(t, shingle) for t in batch["text"].to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values)], ["doc_id", "bits"])

    own = docs.select(F.expr(key).alias("doc_id"), F.col("text").cast("string"))
    return own.mapInArrow(run, f"doc_id {own.schema['doc_id'].dataType.simpleString()}, bits long")


def bit_parts(distinct: DataFrame, parts: int = PARTS) -> list[int]:
    """Masks that deal the 64 bits to ``parts`` equal parts, correlated bits together.

    Every partition sums one 64 x 64 matrix of joint counts; the sums of those are one row per pair of bits.
    """
    def joint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((64, 64))
        for batch in batches:
            raw = batch["bits"].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint8).reshape(-1, 8)
            for at in range(0, len(raw), 1 << 15):
                x = np.unpackbits(raw[at:at + (1 << 15)], axis=1, bitorder="little").astype(np.float32) * 2 - 1
                total += x.T @ x
        i, j = np.triu_indices(64, 1)
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])], ["i", "j", "agree"])

    rows = distinct.select("bits").mapInArrow(joint, "i int, j int, agree double").groupBy("i", "j").agg(F.sum("agree").alias("agree")).collect()
    agree = np.zeros((64, 64))
    for r in rows:
        agree[r.i, r.j] = agree[r.j, r.i] = abs(r.agree)
    free, masks = set(range(64)), []
    for k in range(parts, 0, -1):
        size = len(free) // k
        own = [max(free, key=lambda b: (sum(agree[b, o] for o in free), -b))]
        free.discard(own[0])
        while len(own) < size:
            best = max(free, key=lambda b: (agree[b, own].sum(), -b))
            own.append(best)
            free.discard(best)
        masks.append(sum(1 << b for b in own))
    return masks


def as_long(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def wildcards(mask: int, threshold: int) -> list[int]:
    """The part's bits without each choice of ``threshold`` bits: two fingerprints that differ in up to so many bits
    of the part are equal under at least one of these masks."""
    bits = [1 << b for b in range(64) if mask >> b & 1]
    return [mask & ~sum(c) for c in combinations(bits, threshold)]


def thresholds(distinct: DataFrame, masks: list[int], max_bits: int = MAX_BITS) -> list[int]:
    """The threshold of each part, -1 where the part is not probed.

    The cost of a threshold is the number of probes and of fingerprint pairs that meet there. Pairs that agree exactly
    are counted over the whole corpus. Those at a distance are estimated from them: a wildcard halves the number of
    values. Dynamic programming then shares ``max_bits + 1`` out among the parts.
    """
    found = (distinct.select(F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(as_long(m))) for m in masks])).alias("part", "value"))
             .groupBy("part", "value").agg(F.count("*").alias("n"))
             .groupBy("part").agg(F.sum(F.col("n").cast("double") * F.col("n")).alias("pairs"), F.sum("n").alias("rows")).collect())
    pairs, total = {r.part: r.pairs for r in found}, max([r.rows for r in found], default=0)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for i, mask in enumerate(masks):
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, max_bits - used + 1):
                probes = 0 if t < 0 else len(wildcards(mask, t))
                new = cost + probes * (PROBE_COST * total + pairs.get(i, 0.0) * 2 ** max(t, 0))
                if used + t + 1 not in step or new < step[used + t + 1][0]:
                    step[used + t + 1] = (new, [*chosen, t])
        best = step
    return best[max_bits + 1][1]


def linked_within(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of one group, the index of a fixed member of its linked subgroup."""
    root, rest = np.arange(len(values)), np.arange(len(values))
    while len(rest):
        front, rest, of = rest[:1], rest[1:], rest[0]
        while len(front) and len(rest):
            near = np.zeros(len(rest), bool)
            for at in range(0, len(front), 256):
                near |= (np.bitwise_count(values[front[at:at + 256], None] ^ values[None, rest]) <= max_bits).any(axis=0)
            front, rest = rest[near], rest[~near]
            root[front] = of
    return root


def links(distinct: DataFrame, max_bits: int = MAX_BITS, parts: int = PARTS, cell: int = CELL) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints that connect whatever is within ``max_bits``.

    ``distinct`` has one row per fingerprint. Each takes part in one group for each wildcard of each part. A group
    returns the links of a spanning forest, so its output grows with its members, not with their pairs. A group with
    more than ``cell`` members is cut into chunks, and each pair of chunks is a group of its own.

    Fingerprints are so small that millions may come in one partition. They are spread first, as each takes part in
    dozens of groups.
    """
    spark = distinct.sparkSession
    distinct = spread(spark, distinct)
    masks = bit_parts(distinct, parts)
    probes = [(i, m) for i, t in enumerate(thresholds(distinct, masks, max_bits)) if t >= 0 for m in wildcards(masks[i], t)]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(as_long(m)))) for k, (_, m) in enumerate(probes)])
    probed = distinct.select("bits", F.explode(keys).alias("key"))
    counts = written(spark, probed.groupBy("key").agg(F.count("*").alias("n")).where(f"n > {cell}"), "large-buckets")
    chunks = F.ceil(F.col("n") / F.lit(cell)).cast("int")
    own = F.pmod(F.xxhash64("bits"), chunks).cast("int")
    others = F.transform(F.sequence(F.lit(0), chunks - 1), lambda j: F.least(own, j) * chunks + F.greatest(own, j))
    cells = F.when(F.col("n").isNull(), F.array(F.lit(0))).otherwise(others)
    members = (probed.join(counts, "key", "left").select("bits", "key", F.explode(cells).alias("cell"))
               .groupBy("key", "cell").agg(F.collect_list("bits").alias("members")).where(F.size("members") > 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["members"]
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            sizes = np.diff(lists.offsets.to_numpy())
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
            two = starts[sizes == 2]
            near = two[np.bitwise_count((flat[two] ^ flat[two + 1]).view(np.uint64)) <= max_bits]
            a, b = [flat[near]], [flat[near + 1]]
            for start, n in zip(starts[sizes > 2], sizes[sizes > 2]):
                own = flat[start:start + n]
                root = linked_within(own.view(np.uint64), max_bits)
                away = root != np.arange(n)
                a.append(own[root[away]])
                b.append(own[away])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return members.select("members").mapInArrow(run, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Connected components: ``node`` and ``component``, its smallest node, for every node of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node's larger neighbours, then its smaller ones, are linked to
    the smallest node around it. The number of steps grows with the logarithm of the size. Each step is stored in the
    shared folder, so a lost executor costs one step at most.
    """
    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if larger else pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
        near = both.join(least, F.col("a") == F.col("node"))
        if larger:
            moved = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select(F.col("node").alias("a"), F.col("low").alias("b")))
        return moved.where("a <> b").distinct()

    pairs, mark = edges.where("a <> b").select("a", "b"), None
    while True:
        pairs = reusable(edges.sparkSession, star(star(pairs, True), False))
        now = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == mark:
            break
        mark = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, parts: int = PARTS,
                    key: str = DOC_ID) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``, the smallest ``doc_id`` reachable, for every row of ``docs``. Another
    ``key`` can take the place of the document id.

    Texts without words share the fingerprint 0 and are linked like any other. Rows with a NULL ``doc_id`` take part and
    keep a NULL id; a group of only such rows has a NULL component. Repeated rows get repeated results.
    """
    spark = docs.sparkSession
    own = written(spark, fingerprints(docs, shingle, key), "fingerprints")
    distinct = written(spark, own.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = components(links(distinct.select("bits"), max_bits, parts))
    reach = distinct.join(groups, F.col("bits") == F.col("node"), "left").select("bits", "first", F.coalesce("component", "bits").alias("component"))
    least = reach.groupBy("component").agg(F.min("first").alias("component_id"))
    return own.join(reach.join(least, "component").select("bits", "component_id"), "bits", "left").select("doc_id", "bits", "component_id")


def hex_digits(bits: Column) -> Column:
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(corpus_table(spark, data_dir, "documents"))
    return found.select("doc_id", hex_digits(F.col("bits")).alias("fingerprint"), "component_id")


def keep_one(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of each group, the one with the smallest id; of several rows with that id, one stays.

    Rows are told apart by a number of their own, so ids may repeat or be NULL. They are stored with it, because a
    second run over ``docs`` could number them differently.
    """
    number = free_name(docs, "row_number")
    rows = written(spark, docs.withColumn(number, F.monotonically_increasing_id()), "numbered-rows")
    key = f"struct(doc_id is null as missing, cast(doc_id as long) as id, {number} as row)"  # rows without an id come last
    extra = near_duplicates(rows, key=key).where("doc_id <> component_id").select(F.col("doc_id.row").alias(number))
    kept = rows.join(written(spark, extra, "near-duplicates"), number, "left_anti")
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])
