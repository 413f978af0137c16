"""Near duplicates by SimHash: 64-bit fingerprints linked when they differ in few bits.

The search follows the general pigeonhole principle. Bits that vary together are put
into the same part of the fingerprint, each part gets its own number of bits it may
differ in, and two fingerprints within the distance must then agree with some part's
allowance. Which allowances are cheapest is decided by dynamic programming over
estimated candidate counts. Fingerprints that share no part value with another are
done; the others are verified exactly.

Equal fingerprints are one node from the start, and a link is found by a bit pattern
that both ends reach, never by pairing the members of a group. So thousands of copies
cost a row each, not a row per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpelens.llm.columns import fresh, in_batches
from cpelens.llm.graph import components, stored

BITS = 64
SEED = 42
#: Shingles hashed at a time, so that one very long text needs little memory.
BLOCK = 1 << 16
#: Groups of candidates up to this size are compared member by member.
SMALL = 8


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes set each bit, highest bit first.

    Up to 255 one-byte flags are added eight at a time inside 64-bit words.
    """
    flags = np.unpackbits(hashes.astype(">u8").view(np.uint8)).view(np.uint64).reshape(-1, 8)
    sums = np.add.reduceat(flags, np.arange(0, len(flags), 255), axis=0)
    return sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined, width = b" ".join(found), min(shingle, len(found))
    starts = [0, *accumulate(len(word) + 1 for word in found)]
    total, counts, digest = len(found) - width + 1, np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, total, BLOCK):
        spans = zip(starts[at : min(at + BLOCK, total)], starts[at + width :])
        counts += _bit_counts(np.array([digest(joined[i : j - 1], SEED) for i, j in spans], np.uint64))
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3) -> DataFrame:
    """``(doc_id, digest, fingerprint)`` of every row: a digest of its text, and the fingerprint as a signed 64-bit integer."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t, shingle) for t in batch.column(2).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(marks.view(np.int64))], ["doc_id", "digest", "fingerprint"])

    body = F.col(text).cast("string")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(body).alias("digest"), body.alias("text"))
    return in_batches(rows, of, "doc_id long, digest long, fingerprint long")


def _agreement(marks: DataFrame) -> np.ndarray:
    """For each pair of bits, how often both are set, over all fingerprints; the last entry is their number."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BITS * BITS + 1)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            flags = np.unpackbits(values.view(np.uint8)).reshape(-1, BITS)[:, ::-1].astype(np.float32)
            total[:-1] += (flags.T @ flags).ravel()
            total[-1] += len(flags)
        yield pa.record_batch([pa.array([total.tolist()])], ["sums"])

    sums = in_batches(marks.select("fingerprint"), of, "sums array<double>").select(F.posexplode("sums").alias("at", "n"))
    found = np.zeros(BITS * BITS + 1)
    for at, n in sums.groupBy("at").agg(F.sum("n")).collect():
        found[at] = n
    return found


def correlated_parts(agreement: np.ndarray, parts: int) -> list[list[int]]:
    """Bits dealt into parts of near-equal width, each grown by the bit most correlated with it."""
    n = max(agreement[-1], 1.0)
    both = agreement[:-1].reshape(BITS, BITS) / n
    ones = both.diagonal()
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    tied = np.abs(both - np.outer(ones, ones)) / np.outer(spread, spread)
    left, out = list(range(BITS)), []
    for k in range(parts):
        width, part = len(left) // (parts - k), []
        while len(part) < width:
            best = max(left, key=lambda bit: (tied[bit, part].sum() if part else 0.0, -bit))
            left.remove(best)
            part.append(best)
        out.append(sorted(part))
    return out


def allocate(candidates: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Bits each part may differ in, at the least estimated cost; -1 leaves a part out.

    ``candidates[p][t]`` is the cost of part ``p`` at ``t`` differing bits. A part that
    allows ``t`` bits covers ``t + 1`` units, and ``distance + 1`` units in all leave no
    room for a pair within the distance to escape every part.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for costs in candidates:
        following: dict[int, tuple[float, list[int]]] = {}
        for units, (cost, chosen) in best.items():
            for more in range(distance + 2 - units):
                option = (cost + (costs[more - 1] if more else 0.0), [*chosen, more - 1])
                if units + more not in following or option < following[units + more]:
                    following[units + more] = option
        best = following
    return best[distance + 1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _bits(of: Iterable[int]) -> int:
    return sum(1 << bit for bit in of)


def probe_masks(marks: DataFrame, distance: int, layouts: tuple[int, ...] = (2, 3)) -> list[int]:
    """Masks of which at least one makes any two fingerprints within ``distance`` equal.

    For each layout, all fingerprints are counted by part value. That gives the number
    of candidates for equal parts; for parts that may differ, it is scaled by how often
    two fingerprints agree in the bits left out. The cheapest layout wins: a row per
    fingerprint and mask, plus the candidates.
    """
    agreement = _agreement(marks)
    n = max(agreement[-1], 1.0)
    ones = agreement[:-1].reshape(BITS, BITS).diagonal() / n
    agree = ones**2 + (1 - ones) ** 2
    dealt = [correlated_parts(agreement, k) for k in layouts if k <= distance + 1] or [correlated_parts(agreement, 1)]
    whole = [part for layout in dealt for part in layout]
    keys = F.array(*[F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_signed(_bits(p)))).alias("value")) for k, p in enumerate(whole)])
    sizes = marks.select(F.explode(keys).alias("key")).groupBy("key").agg(F.count("*").cast("double").alias("n"))
    pairs = {r["part"]: r["pairs"] for r in sizes.groupBy("key.part").agg(F.sum(F.col("n") * (F.col("n") - 1)).alias("pairs")).collect()}
    best, at = None, 0
    for layout in dealt:
        costs = []
        for part in layout:
            subsets = [list(combinations(part, t)) for t in range(distance + 1)]
            costs.append([sum(n + (pairs.get(at, 0.0) + 1) / np.prod(agree[list(out)]) for out in each) for each in subsets])
            at += 1
        cost, allowed = allocate(costs, distance)
        masks = [_signed(_bits(set(part) - set(out))) for part, t in zip(layout, allowed) if t >= 0 for out in combinations(part, t)]
        best = min(best or (cost, masks), (cost, masks))
    return best[1]


def links(marks: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within ``distance`` bits, directly or over others.

    Candidates share a masked value with another fingerprint. Most such groups have two or
    three members that met by chance, which are compared as they are. The members of larger
    groups each list the patterns that half the distance can reach; two of them are within
    the distance exactly if they meet in one. A pattern is reached by at most as many
    fingerprints as it has such neighbours, so its group is small, whatever the data.
    """
    masks = probe_masks(marks, distance)
    probes = F.array(*[F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value")) for k, m in enumerate(masks)])
    probed = marks.select("fingerprint", F.explode(probes).alias("key")).select("fingerprint", "key.*")
    shared = probed.groupBy("mask", "value").agg(F.count("*").alias("n")).where("n > 1")
    candidates = stored(probed.join(shared, ["mask", "value"]))

    near = lambda a, b: (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= distance)
    pairs = F.flatten(F.transform("found", lambda a: F.transform(F.filter("found", lambda b: near(a, b)), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    few = candidates.where(F.col("n") <= SMALL).groupBy("mask", "value").agg(F.collect_list("fingerprint").alias("found"))
    compared = few.select(F.explode(pairs).alias("link")).select("link.*")

    flips = [_signed(_bits(c)) for r in range(distance // 2 + 1) for c in combinations(range(BITS), r)]
    clear = [_signed(1 << bit) for bit in range(BITS)] if distance % 2 else [0]
    spread = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    many = candidates.where(F.col("n") > SMALL).select("fingerprint").distinct().repartition(spread, "fingerprint")
    met = many.select("fingerprint", F.explode(F.lit(flips)).alias("flip")).select("fingerprint", F.explode(F.lit(clear)).alias("clear"), F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("met"))
    met = met.groupBy("clear", F.col("met").bitwiseAND(F.bitwise_not("clear")).alias("met")).agg(F.collect_set("fingerprint").alias("found"))
    reached = met.where(F.size("found") > 1).select(F.array_min("found").alias("a"), F.explode("found").alias("b")).where("a != b")
    return compared.union(reached).distinct()


def _grouped(docs: DataFrame, text: str, doc_id: str, shingle: int, distance: int) -> DataFrame:
    """``fingerprints`` with the label of each one's component and the smallest document id in it."""
    rows = stored(fingerprints(docs, text, doc_id, shingle))
    marks = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    labels = components(links(marks, distance)).withColumnRenamed("node", "fingerprint")
    joined = marks.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    first = joined.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return rows.join(joined.join(first, "label").select("fingerprint", "label", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3, distance: int = 2) -> DataFrame:
    """Each document's fingerprint (16 hex digits) and the smallest document id it is linked to, itself included.

    Texts without words share fingerprint zero and are linked like any others. Repeated
    rows each keep a row. A null id counts for no component; a component whose ids are all
    null has a null id. An empty table gives an empty result.
    """
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return _grouped(docs, text, doc_id, shingle, distance).select("doc_id", hexed.alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3, distance: int = 2) -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns.

    Rows that repeat an id and its text count as one document, rows that repeat only the id
    as several. Documents without an id can't be told apart by it, so all of them stay.
    """
    digest = fresh(docs, "_digest")
    known = docs.withColumn(digest, F.xxhash64(F.col(text).cast("string"))).where(F.col(doc_id).isNotNull())
    first = _grouped(docs, text, doc_id, shingle, distance).where("doc_id IS NOT NULL").groupBy("label").agg(F.min(F.struct("doc_id", "digest")).alias("_kept")).select("_kept.*")
    kept = known.join(first, (known[doc_id] == first["doc_id"]) & (known[digest] == first["digest"]), "left_semi").dropDuplicates([doc_id, digest])
    return kept.drop(digest).unionByName(docs.where(F.col(doc_id).isNull()))
