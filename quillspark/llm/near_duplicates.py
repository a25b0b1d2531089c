"""Link documents whose sets of word n-grams are similar, by a pigeonhole join of parity sketches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm import corpus
from quillspark.llm.components import connected_components, spanning_links
from quillspark.llm.wordbytes import SPACES, TextBytes, byte_set, mix, slices

WORDS = 5
PERCENT = 80
BUCKET_BYTES = 32 << 20
GROUP_BYTES = 32 << 20
LEAST_SKETCH_BITS = 1024
# Groups of sketches are so much smaller than those of texts, as every two of their sets are compared.
SKETCH_SHARE = 16
SENT_ROWS = 2048

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingle_sets(run: TextBytes, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct n-grams of lower-case words.

    A text with fewer words has one n-gram, all of them; a text without words has none.
    """
    run = run.mapped(_LOWER)
    starts, ends, first = run.words(byte_set(SPACES))
    single = run.spans_hash(starts, ends)
    grams = single.copy()
    for i in range(1, words):
        grams[: len(single) - i] = mix(grams[: len(single) - i] * np.uint64(3) + single[i:])
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            yield np.unique(grams[a : b - words + 1])
        elif b > a:
            yield mix(np.array([sum(int(h) * 3**i for i, h in enumerate(single[a:b])) % 2**64], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


class Bands:
    """Size bands and, for each, the number of parts that its sketches are cut into.

    Linked sets differ in size by at most the factor ``100 / percent``, so they lie in the same band or in
    neighbouring ones, and at most ``(100 - percent) / (100 + percent)`` of their joint size are not shared.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self._step = math.log(100 / percent)

    def of(self, size: int) -> int:
        return int(math.log(size) / self._step + 1e-9)

    def most_apart(self, joint: np.ndarray | int) -> np.ndarray | int:
        return joint * (100 - self.percent) // (100 + self.percent)

    @lru_cache(None)
    def parts(self, band: int) -> tuple[int, int]:
        """How many parts a band's sketches have, and how many of them are spare.

        There is one more part than n-grams may differ, and so many spare ones that a set is very likely to have
        n-grams in as many parts as that.
        """
        apart = int(self.most_apart(int(2 * math.exp(self._step * (band + 1)))))
        least, parts = max(1.0, math.exp(self._step * (band - 1))), apart + 3
        while True:
            empty = math.exp(-least / parts)
            spread = math.sqrt(parts * empty * max(0.0, 1 - (1 + least / parts) * empty))
            if parts * (1 - empty) - 4 * spread >= apart + 1 or parts > 20 * least:
                return parts, parts - apart - 1
            parts += 1 + parts // 50

    def signatures(self, grams: np.ndarray) -> np.ndarray:
        """The parts of a set's parity sketch, each hashed with its place.

        Each n-gram flips one bit of a long sketch, so sketches differ in no more bits than their sets in
        n-grams. Only the odd bits of a part enter its hash, by exclusive or. With more parts than n-grams may
        differ, linked sets agree in at least one part, and in all spare ones more. So that many parts without
        n-grams, which say nothing, can be left out. A set is cut for its own band and for the next one.
        """
        flips = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5)))])
        found, own = [], self.of(len(grams))
        for band in (own, own + 1):
            parts, spare = self.parts(band)
            cuts = np.arange(parts, dtype=np.uint64) * np.uint64(2**64 // parts)
            places = np.append(np.searchsorted(grams, cuts), len(grams))
            parity = flips[places[1:]] ^ flips[places[:-1]]
            keys = mix(parity ^ mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)))
            empty = places[1:] == places[:-1]
            found.append(keys[~(empty & (np.cumsum(empty) <= spare))])
        return np.concatenate(found)


def _set_key(grams: np.ndarray) -> np.ndarray:
    """Two numbers that only equal sets share. The first alone serves as the node of a set while candidates are sought."""
    return mix(np.array([grams.sum(), np.bitwise_xor.reduce(mix(grams))], np.uint64))


def parity_sketch(grams: np.ndarray) -> bytes:
    """A bit string in which each n-gram flips one bit; sketches differ in no more bits than their sets in n-grams."""
    bits = max(LEAST_SKETCH_BITS, 1 << len(grams).bit_length())
    return np.packbits((np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(bool)).tobytes()


def _aligned(sketches: list[bytes]) -> np.ndarray:
    """Sketches as columns of one matrix; longer ones are folded to the length of the shortest."""
    words = min(map(len, sketches)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, words), axis=0) for s in sketches], axis=1)


def _apart(columns: np.ndarray, one: np.ndarray) -> np.ndarray:
    """In how many bits each column differs from one."""
    total = np.zeros(columns.shape[1], np.int32)
    for word, other in zip(columns, one):
        total += np.bitwise_count(word ^ other)
    return total


def _describe(words: int) -> Callable:
    """Number of n-grams, the key of their set, its node and its sketch."""

    def describe(texts: pa.Array) -> pa.Array:
        sizes, keys, nodes, sketches = [], [], [], []
        for _, run in slices(texts):
            for grams in shingle_sets(run, words):
                sizes.append(len(grams))
                key = _set_key(grams) if len(grams) else None
                keys.append(None if key is None else key.tobytes())
                nodes.append(None if key is None else int(key.view(np.int64)[0]))
                sketches.append(None if key is None else parity_sketch(grams))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(nodes, pa.int64()), pa.array(sketches, pa.binary())],
            ["n_shingles", "set_key", "node", "sketch"])

    return describe


def _send_signatures(words: int, percent: int, buckets: int) -> Callable:
    """Deal the signatures of sets into buckets, so copies count as one; of equal ones in ``SENT_ROWS`` rows, only the first is sent, with links that connect the others to it."""
    bands = Bands(percent)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, SENT_ROWS) for whole in batches for at in range(0, len(whole), SENT_ROWS)):
            found = {}
            for _, run in slices(batch["text"]):
                for grams in shingle_sets(run, words):
                    if len(grams) and (node := int(_set_key(grams).view(np.int64)[0])) not in found:
                        found[node] = bands.signatures(grams)
            keys = np.concatenate([np.zeros(0, np.uint64), *found.values()])
            docs = np.repeat(np.array(list(found), np.int64), [len(f) for f in found.values()])
            order = np.lexsort((docs, keys))
            keys, docs = keys[order], docs[order]
            new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
            hubs = docs[new][np.cumsum(new) - 1]
            local = spanning_links(np.stack([docs, hubs])[:, docs != hubs])
            keys, docs = keys[new], docs[new]
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [(b, keys[order[i:j]].tobytes(), docs[order[i:j]].tobytes(), b"", b"")
                    for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i]
            rows.append((int(keys[0] >> np.uint64(32)) % buckets if len(keys) else 0, b"", b"", local[0].tobytes(), local[1].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 4])], ["bucket", "keys", "docs", "a", "b"])

    return send


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in column), kind)


def _meet(table: pa.Table) -> pa.Table:
    """Connect the documents of a bucket that share signatures, with one link for each document at most."""
    keys, docs = _numbers(table["keys"], np.uint64), _numbers(table["docs"], np.int64)
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    hubs = docs[new][np.cumsum(new) - 1]
    links = np.concatenate([np.stack([docs, hubs])[:, docs != hubs],
                            np.stack([_numbers(table["a"], np.int64), _numbers(table["b"], np.int64)])], axis=1)
    links = spanning_links(links)
    return pa.table({"a": links[0], "b": links[1]})


def linked_groups(ids: np.ndarray, sizes: np.ndarray, sketches: list[bytes], percent: int, sets: list[np.ndarray] | None = None) -> np.ndarray:
    """The smallest id that each set reaches over links between these sets.

    Sets that no search has reached yet are compared with each newly reached one: first by size and by the
    Hamming distance of their sketches, then n-gram by n-gram, which is exact. Without ``sets``, all pairs count as
    linked that sizes and sketches don't rule out. Reached sets are not compared again.
    """
    waiting, columns = np.argsort(ids, kind="stable"), _aligned(sketches)
    # Most pairs already differ too much when their sketches are folded to about one bit for each n-gram.
    short = columns
    while len(short) % 2 == 0 and 32 * len(short) * 4 > 3 * sizes.max():
        short = short[: len(short) // 2] ^ short[len(short) // 2 :]
    label, left, room = np.array(ids), short[:, waiting], (sizes * (100 - percent))[waiting]
    while len(waiting):
        root, waiting, left, room = waiting[0], waiting[1:], left[:, 1:], room[1:]
        reached = [root]
        while reached and len(waiting):
            x = reached.pop()
            most = room + sizes[x] * (100 - percent)
            near = np.flatnonzero(_apart(left, short[:, x]) * (100 + percent) <= most)
            near = near[_apart(columns[:, waiting[near]], columns[:, x]) * (100 + percent) <= most[near]]
            if len(near) and sets is not None:
                both = np.concatenate([sets[i] for i in waiting[near]])
                place = np.minimum(np.searchsorted(sets[x], both), sizes[x] - 1)
                shared = np.add.reduceat((sets[x][place] == both).astype(np.int64), np.append(0, np.cumsum(sizes[waiting[near]])[:-1]))
                near = near[100 * shared >= percent * (sizes[waiting[near]] + sizes[x] - shared)]
            if len(near):
                label[waiting[near]] = ids[root]
                reached.extend(waiting[near])
                waiting, left, room = np.delete(waiting, near), np.delete(left, near, axis=1), np.delete(room, near)
    return label


GROUP = ("component", "band", "i", "j")


def _link_groups(percent: int, words: int | None = None) -> Callable:
    """Search each group for links; returns one link to its group's first for each document.

    With ``words``, rows have texts and are compared exactly; otherwise they have ``n_shingles`` and ``sketch``.
    """

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in GROUP]).combine_chunks()
        ids, sets = table["doc_id"].to_numpy(), None
        if words is None:
            sizes, sketches = table["n_shingles"].to_numpy(), table["sketch"].to_pylist()
        else:
            sets = [grams for _, run in slices(table["text"]) for grams in shingle_sets(run, words)]
            sizes, sketches = np.array([len(s) for s in sets], np.int64), [parity_sketch(s) for s in sets]
        group = np.stack([table[c].to_numpy() for c in GROUP])
        cuts = np.flatnonzero(np.append(True, (group[:, 1:] != group[:, :-1]).any(axis=0)))
        labels = np.concatenate([linked_groups(ids[a:b], sizes[a:b], sketches[a:b], percent, sets and sets[a:b]) for a, b in zip(cuts, [*cuts[1:], len(ids)])])
        return pa.table({"a": ids[ids != labels], "b": labels[ids != labels]})

    return link


def _placed(members: DataFrame, percent: int, size: Column, most: int) -> DataFrame:
    """Place the sets of each component in groups, such that every two that may be linked meet in one.

    A group holds a size band and the one below it. Where the sizes of those add up to more than ``most``, they are cut into chunks, and each pair of chunks is a group.
    """
    band = F.floor(F.ln("n_shingles") / math.log(100 / percent) + 1e-9).cast("int")
    members = members.withColumn("band", F.explode(F.array(band, band + 1)))
    chunks = corpus.stored(members.groupBy("component", "band").agg(F.ceil(F.sum(size) / most).cast("int").alias("chunks")), "chunks")
    own = F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int")
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    pairs = F.when(F.col("chunks") == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.filter(every, lambda k: k != own), lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j"))))
    return members.join(chunks, ["component", "band"]).withColumn("p", F.explode(pairs)).select(*members.columns, "p.*")


def group_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Group documents that links connect: two are linked when their n-gram sets overlap by ``percent`` or more.

    Needs ``doc_id`` (long) and ``text``. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that the document
    reaches, its own included, one row per row of ``docs``. Documents without words are linked with nothing. Rows without
    an id get no component. No link is lost:

    1. Documents with equal sets are one from here on, so large groups of copies cost no more than one document.
    2. Documents that share a signature of their parity sketch are candidates, and candidates connect to groups. In a large corpus,
       common passages connect a good part of all documents.
    3. Within these groups, whole sketches are compared, which are far smaller than texts. Pairs that they don't rule out connect to smaller groups.
    4. Each of those is compared exactly, one size band at a time. Bands of more than ``group_bytes`` are cut into chunks,
       and each pair of chunks is compared on its own.

    What is known of each group of copies or candidates is written before it is joined, so the join can split a large group.
    """
    docs = docs.select("doc_id", "text")
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    facts_of = F.arrow_udf(_describe(words), "struct<n_shingles:bigint,set_key:binary,node:bigint,sketch:binary>")
    facts = corpus.stored(docs.select("doc_id", facts_of("text").alias("f")).select("doc_id", "f.*"), "shingle_facts")
    known = docs.where("doc_id is not null")

    buckets = max(1, math.ceil(2 * size / BUCKET_BYTES))
    sent = known.mapInArrow(_send_signatures(words, percent, buckets), "bucket int, keys binary, docs binary, a binary, b binary")
    candidates = connected_components(sent.groupBy("bucket").applyInArrow(_meet, "a long, b long"))
    sets = corpus.stored(facts.where("set_key is not null and doc_id is not null").groupBy("set_key", "node", "n_shingles", "sketch").agg(
        F.min("doc_id").alias("first")), "sets")

    task = F.pmod(F.xxhash64(*GROUP), F.lit(max(1, math.ceil(4 * size / group_bytes)))).alias("task")
    members = sets.join(candidates, "node").select(F.col("first").alias("doc_id"), "n_shingles", "sketch", "component")
    sketched = _placed(members, percent, F.octet_length("sketch"), max(1, group_bytes // SKETCH_SHARE))
    near = connected_components(sketched.select("*", task).groupBy("task").applyInArrow(_link_groups(percent), "a long, b long"))

    members = sets.drop("node").join(near, F.col("first") == F.col("node"))
    placed = _placed(members.select(F.col("first").alias("doc_id"), "n_shingles", "component").distinct(), percent, F.col("n_shingles") * 8, group_bytes)
    texts = known.join(placed.drop("n_shingles"), "doc_id").select("*", task)
    groups = connected_components(texts.groupBy("task").applyInArrow(_link_groups(percent, words), "a long, b long"))

    merged = sets.select("set_key", "first").join(groups, F.col("first") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first").alias("group"))
    return facts.drop("node", "sketch").join(merged, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id")).alias("component_id"))


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share nine tenths of their 3-word sequences."""
    return group_documents(corpus.documents(spark, folder), words=3, percent=90)
