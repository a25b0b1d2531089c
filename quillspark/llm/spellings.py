"""Group spelling variants: words that one edit turns into a much more frequent word."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.llm import corpus

LEAST_LETTERS = 6
LEAST_COUNT = 5
TIMES = 5
SAMPLE_WORDS = 50_000
CELL_WORDS = 32_768
LEAF_WORDS = 32
PIECE_BYTES = 1 << 20
COUNTED_WORDS = 300_000

#: Letters are a-z in either case and all characters from U+00C0 to U+00FF, here as UTF-8.
_WORD = re.compile(rb"(?:[a-z]++|\xc3[\x80-\xbf])+")
_GAP = re.compile(rb"[^a-z\x80-\xff]")

# One number holds a word's letter counts in unary: so many bits for each letter are as many as are counted. All letters beyond a-z count as one.
_CAPS = np.array([3 if x in "aeio" else 2 for x in "abcdefghijklmnopqrstuvwxyz"] + [8])
_PLACES = np.append(0, np.cumsum(_CAPS)[:-1])


def _pieces(text: bytes) -> Iterator[bytes]:
    """Cut a long text between words."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        yield text[at:end].lower()
        at = end


def _count(letters: int) -> Callable:
    def rows(counts: Counter) -> pa.RecordBatch:
        found = [(word.decode(), n) for word, n in counts.items()]
        found = [(word, n) for word, n in found if len(word) >= letters]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                for piece in _pieces(text.as_py() or b""):
                    counts.update(_WORD.findall(piece))
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return count


def count_words(docs: DataFrame, letters: int = LEAST_LETTERS) -> DataFrame:
    """How often each word of at least so many letters occurs in all texts: ``word``, with A-Z in lower case, and ``n``."""
    counted = docs.select("text").mapInArrow(_count(letters), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: np.ndarray) -> np.ndarray:
    """The letter counts of words (rows of Latin-1 codes) as one 64-bit number each.

    The number of different bits is at most the L1 distance between two words' letter counts, so one edit changes two bits at most.
    """
    kind = np.where((words >= 97) & (words <= 122), words.astype(np.int64) - 97, 26)
    counts = np.bincount((np.arange(len(words))[:, None] * 27 + kind).ravel(), minlength=27 * len(words)).reshape(-1, 27)
    unary = (np.uint64(1) << np.minimum(counts, _CAPS).astype(np.uint64)) - np.uint64(1)
    return np.bitwise_or.reduce(unary << _PLACES.astype(np.uint64), axis=1) if len(words) else np.zeros(0, np.uint64)


class LetterTree:
    """A k-d tree over letter counts. Each node splits its words by whether they have a letter so many times.

    A node's box spans the lowest and highest counts of each letter: those of its own words if ``tight``, else all that
    the splits above allow. A search visits only nodes whose box lies within reach.
    """

    def __init__(self, counts: np.ndarray, leaf: int, tight: bool):
        self.counts, self.tight, self.leaves = counts, tight, []
        self.root = self._grow(np.arange(len(counts)), 0, (1 << 64) - 1, leaf)

    def _grow(self, members: np.ndarray, low: int, high: int, leaf: int) -> tuple:
        counts = self.counts[members]
        if self.tight and len(members):
            low, high = int(np.bitwise_and.reduce(counts)), int(np.bitwise_or.reduce(counts))
        if len(members) > leaf:
            having = np.unpackbits(counts.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
            bit = int(np.abs(2 * having.astype(np.int64) - len(members)).argmin())
            if 0 < having[bit] < len(members):
                letter = int(np.searchsorted(_PLACES, bit, "right")) - 1
                start, end = int(_PLACES[letter]), int(_PLACES[letter] + _CAPS[letter])
                has = (counts >> np.uint64(bit)) & np.uint64(1) > 0
                fewer = high & ~((1 << end) - (1 << bit))
                more = low | ((1 << (bit + 1)) - (1 << start))
                return low, high, self._grow(members[~has], low, fewer, leaf), self._grow(members[has], more, high, leaf)
        self.leaves.append(members)
        return low, high, len(self.leaves) - 1, None

    def search(self, counts: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """Every leaf with the queries that lie within ``reach`` of its box."""
        waiting = [(self.root, np.arange(len(counts)))]
        while waiting:
            (low, high, first, second), asked = waiting.pop()
            inside = counts[asked]
            apart = np.bitwise_count(np.uint64(low) & ~inside) + np.bitwise_count(inside & ~np.uint64(high))
            asked = asked[apart <= reach]
            if len(asked) and second is None:
                yield first, asked
            elif len(asked):
                waiting += [(first, asked), (second, asked)]


def _codes(words: pa.ChunkedArray | list[str], length: int) -> np.ndarray:
    """Words of one length as a matrix of Latin-1 codes."""
    return np.frombuffer("".join(words if isinstance(words, list) else words.to_pylist()).encode("latin-1"), np.uint8).reshape(-1, length)


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the words of each pair differ by exactly one letter replaced or, in the longer word, inserted."""
    width = short.shape[1]
    if long.shape[1] == width:
        return np.count_nonzero(short != long, axis=1) == 1
    before = np.logical_and.accumulate(short == long[:, :width], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= width


def near_pairs(asked: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs that differ by one edit. ``asked`` has words as long as those in ``words``, or one letter shorter."""
    reach = 2 if asked.shape[1] == words.shape[1] else 1
    counts, of_asked = letter_counts(words), letter_counts(asked)
    tree, found = LetterTree(counts, LEAF_WORDS, True), [np.zeros((2, 0), np.int64)]
    for leaf, queries in tree.search(of_asked, reach):
        members = tree.leaves[leaf]
        for part in np.array_split(queries, 1 + len(queries) * len(members) // (1 << 22)):
            i, j = np.nonzero(np.bitwise_count(of_asked[part][:, None] ^ counts[members]) <= reach)
            i, j = part[i], members[j]
            right = one_edit(asked[i], words[j])
            found.append(np.stack([i[right], j[right]]))
    return tuple(np.concatenate(found, axis=1))


def _route(trees: dict[int, LetterTree]) -> Callable:
    """Put each word into its cell, and ask all cells where words one edit away may lie."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.array(batch["word"].to_pylist(), object), batch["n"].to_numpy()
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            for length in np.unique(lengths):
                mine = np.flatnonzero(lengths == length)
                counts = letter_counts(_codes(words[mine].tolist(), length))
                for target, reach in ((length, 0), (length, 2), (length + 1, 1)):
                    tree = trees.get(int(target))
                    for cell, asked in tree.search(counts, reach) if tree else [(0, np.arange(len(mine)))]:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(asked), x, np.int32)) for x in (target, cell, reach)]
                            + [pa.array(words[mine[asked]], pa.string()), pa.array(n[mine[asked]])], ["length", "cell", "reach", "word", "n"])

    return route


def _meet(table: pa.Table) -> pa.Table:
    """For the words of a cell and those that asked it: how many near ones each has here, and the most frequent of them."""
    reach, length = table["reach"].to_numpy(), table["length"][0].as_py()
    words, n = np.array(table["word"].to_pylist(), object), table["n"].to_numpy()
    stored, out = np.flatnonzero(reach == 0), []
    for asking, width in ((2, length), (1, length - 1)):
        asked = np.flatnonzero(reach == asking)
        if not len(asked) or not len(stored):
            continue
        i, j = near_pairs(_codes(words[asked].tolist(), width), _codes(words[stored].tolist(), length))
        i, j = asked[i], stored[j]
        for a, b in ((i, j),) if asking == 2 else ((i, j), (j, i)):
            order = np.lexsort((words[b].astype(str), -n[b], a))
            first = np.flatnonzero(np.append(True, a[order][1:] != a[order][:-1])[: len(a)])
            best = order[first]
            out.append((words[a[best]], np.diff(np.append(first, len(a))), words[b[best]], n[b[best]]))
    columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, object)] * 4
    return pa.table({"word": pa.array(columns[0], pa.string()), "n_near": pa.array(columns[1].astype(np.int64)),
                     "near": pa.array(columns[2], pa.string()), "near_n": pa.array(columns[3].astype(np.int64))})


def _top_trees(words: DataFrame, cell_words: int) -> dict[int, LetterTree]:
    """For each length, a tree whose leaves are cells of about ``cell_words`` words, fitted on at most ``SAMPLE_WORDS`` words."""
    total = words.count()
    sample = [r["word"] for r in words.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE_WORDS).collect()]
    leaf = max(1, cell_words * len(sample) // max(1, total))
    lengths: dict[int, list[str]] = {}
    for word in sample:
        lengths.setdefault(len(word), []).append(word)
    return {n: LetterTree(letter_counts(_codes(group, n)), leaf, False) for n, group in lengths.items()}


def group_variants(words: DataFrame, times: int = TIMES, cell_words: int = CELL_WORDS) -> DataFrame:
    """For each word, the more frequent word that it is probably a variant of.

    ``words`` has distinct ``word`` (letters as in ``count_words``) and ``n``. Two words are near if they differ by exactly one letter inserted, deleted or
    replaced. A word's ``form`` is its most frequent near word (of equally frequent ones, the first in code-point order), if that is at least
    ``times`` as frequent; otherwise null. ``root`` is reached by following forms to the last, and is the word itself without any. Also returns ``n``,
    ``n_near`` (how many near words there are) and ``form_n``. An empty table gives an empty table.

    One edit changes letter counts by two at most. So words are cut into cells by k-d trees over letter counts, one for each
    length, and each word asks only the cells within that distance, for its own length and the next. Inside a cell, a finer tree finds
    candidates, whose letters are then compared in order. The upper trees are fitted on a sample, which decides how even the cells are, not what is found.
    """
    asked = words.mapInArrow(_route(_top_trees(words, cell_words)), "length int, cell int, reach int, word string, n long")
    found = asked.groupBy("length", "cell").applyInArrow(_meet, "word string, n_near long, near string, near_n long")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("b"))
    formed = F.coalesce(-F.col("b.order") >= times * F.col("n"), F.lit(False))
    joined = corpus.stored(words.join(best, "word", "left").select(
        "word", F.when(formed, F.col("b.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, -F.col("b.order")).alias("form_n")), "forms")

    roots = joined.where("form is not null").select("word", F.col("form").alias("root"))
    most = joined.agg(F.max("n")).first()[0] or 1
    # Each step to a form multiplies the count, which bounds the steps; every round doubles those taken.
    for _ in range(math.ceil(math.log2(1 + math.log(max(most, times), max(2, times))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = corpus.stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, letters: int = LEAST_LETTERS, least: int = LEAST_COUNT, times: int = TIMES,
                      cell_words: int = CELL_WORDS) -> DataFrame:
    """Group the words of all texts by spelling (see ``group_variants``).

    Needs ``text``; null counts as empty. Words are maximal runs of letters (a-z in either case and U+00C0 to U+00FF) with A-Z in lower
    case. Those with at least ``letters`` letters that occur at least ``least`` times take part. Repeated rows count each.
    """
    words = corpus.stored(count_words(docs, letters).where(F.col("n") >= least), "words")
    return group_variants(words, times, cell_words)
