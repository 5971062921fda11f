"""Alignment of two tokenizers' ids over the same texts.

Both tokenizers cut a text's bytes, each in its own way.  Where a token of both
ends, a group ends; within a group, tokens whose bytes overlap are linked.  How
many documents link a pair of ids tells which id of the second vocabulary best
stands for an id of the first.

Neither tokenizer joins characters across a space that follows another
character, so texts are cut there, and each distinct stretch is aligned once for
many texts.  The ends of its tokens are the keys of one dictionary for each
tokenizer; the keys that both have cut the id lists into groups.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandflow.llm import text_arrays as T
from brandflow.llm.stored import stored

MOST_KNOWN = 200_000
ALIGNED_BYTES = 1 << 18
PAIR_BITS = 20
MOST_BROADCAST = 1 << 19
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
SCHEMA = ", ".join(f"{name} long" for name in COUNTS) + ", groups string, links array<struct<a: int, b: int, times: int>>"


def _byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable
    Latin-1 characters are themselves, the other bytes follow from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = sorted(set(range(256)) - set(printable))
    return {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(rest)}


def _piece_bytes(piece: str) -> bytes:
    """The bytes of a subword piece, in which U+2581 is a space and <0x41> a byte."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def _slices(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """Where both tokenizers end a token: the byte offsets, and how many tokens of each end up to there."""
    index_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1)))
    index_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1)))
    common = sorted(index_a.keys() & index_b.keys())
    return common, [index_a[x] for x in common], [index_b[x] for x in common]


class Aligner:
    """Aligns stretches of text and remembers the most frequent of them."""

    def __init__(self, bpe: bytes, pieces: bytes):
        self.a = tokenizers.Tokenizer.from_buffer(bpe)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        byte_of, vocabulary = _byte_level(), self.a.get_vocab(True)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(byte_of.get(c, 63) for c in token)
        self.bytes_b = [_piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.size_a, self.size_b = (np.array([len(x) for x in side]) for side in (self.bytes_a, self.bytes_b))
        # Each id as it stands inside a group and at the end of its side.
        self.written = [f"{i}{x}" for i in range(len(self.bytes_a)) for x in ",|"]
        self.written += [f"{i}{x}" for i in range(len(self.bytes_b)) for x in ",;"]
        crossing = any(re.search(r"\S ", x.decode(errors="replace")) for x in self.bytes_b)
        # A space after another character; a last one stays, since the second tokenizer gives empty texts no token.
        self.cut = re.compile(r"(?!)" if crossing else r"(?s)(?<=\S) (?=.)")
        self.known, self.groups = {}, []
        self.counts, self.links, self.met = np.zeros((0, 4), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def links_of(self, chosen: np.ndarray) -> np.ndarray:
        """The links of known stretches, one stretch after another."""
        length, first = self.counts[chosen, 3], np.cumsum(self.counts[:, 3]) - self.counts[:, 3]
        return self.links[np.arange(int(length.sum())) + np.repeat(first[chosen] - (np.cumsum(length) - length), length)]

    def forget(self) -> None:
        """Keep the stretches met most often, half of ``MOST_KNOWN`` at most, and none met once."""
        kept = np.argsort(-self.met, kind="stable")[: MOST_KNOWN // 2]
        kept = np.sort(kept[self.met[kept] > 1])
        stretches, numbers = list(self.known), kept.tolist()
        self.known = {stretches[x]: i for i, x in enumerate(numbers)}
        self.groups = [self.groups[x] for x in numbers]
        self.links = self.links_of(kept)
        self.counts, self.met = self.counts[kept], self.met[kept] // 2

    def learn(self, stretches: list[str]) -> None:
        """Align new stretches, given without the space that each begins with."""
        whole = [" " + x for x in stretches]
        ids_a = [x.ids for x in self.a.encode_batch_fast(whole, add_special_tokens=False)]
        ids_b = self.b.encode(stretches, num_threads=1)
        data = "".join(whole).encode()
        lost = np.zeros(len(whole), bool)
        for ids, table in ((ids_a, self.bytes_a), (ids_b, self.bytes_b)):
            if b"".join(map(table.__getitem__, chain.from_iterable(ids))) != data:
                lost |= [b"".join(map(table.__getitem__, x)) != text.encode() for x, text in zip(ids, whole)]
        for i in np.flatnonzero(lost):
            ids_a[i], ids_b[i] = [], []

        flat_a, flat_b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(self.size_a[flat_a]), np.cumsum(self.size_b[flat_b])
        common, to_a, to_b = _slices(ends_a, ends_b)
        written = np.zeros(len(flat_a) + len(flat_b), np.int64)
        for flat, ends, before, texts in ((flat_a, ends_a, [0, *to_b], 0), (flat_b, ends_b, [*to_a, 0], 2 * len(self.bytes_a))):
            group = np.searchsorted(common, ends)
            closes = np.append(group[1:] != group[:-1], True)[: len(group)]
            written[np.arange(len(flat)) + np.array(before)[group]] = 2 * flat + closes + texts
        written = [self.written[x] for x in written.tolist()]

        # Within a slice, each byte offset where a token of either side ends closes the overlap of one pair.
        cuts = np.union1d(ends_a, ends_b)
        links = (flat_a[np.searchsorted(ends_a, cuts)] << PAIR_BITS) + flat_b[np.searchsorted(ends_b, cuts)]

        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(whole)) for x in (ids_a, ids_b))
        last = np.append(0, ends_a)[np.cumsum(n_a)]
        n_groups, n_links = (np.diff(np.searchsorted(x, last, "right"), prepend=0) for x in (common, cuts))
        ends = np.cumsum(n_a + n_b).tolist()
        self.known.update(zip(stretches, range(len(self.groups), len(self.groups) + len(stretches))))
        self.groups += ["".join(written[i:j]) for i, j in zip([0, *ends], ends)]
        self.counts = np.concatenate([self.counts, np.stack([np.where(lost, -1, n_a), n_b, n_groups, n_links], axis=1)])
        self.links = np.concatenate([self.links, links])
        self.met = np.append(self.met, np.zeros(len(stretches), np.int64))

    def texts(self, texts: list[str]) -> list[pa.Array]:
        """Counts, groups and links of whole texts."""
        cut = [self.cut.split(x) if x else [] for x in texts]
        new = set(chain.from_iterable(cut)) - self.known.keys()
        if len(self.known) + len(new) > MOST_KNOWN:
            self.forget()
            new = set(chain.from_iterable(cut)) - self.known.keys()
        if new:
            self.learn(list(new))
        n, size = len(texts), np.array([len(x) for x in cut], np.int64)
        chosen = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, int(size.sum()))
        self.met += np.bincount(chosen, minlength=len(self.met))
        owner = np.repeat(np.arange(n), size)
        lost = np.bincount(owner, self.counts[chosen, 0] < 0, n) > 0
        chosen, owner = chosen[~lost[owner]], owner[~lost[owner]]
        totals = [np.bincount(owner, self.counts[chosen, k], n).astype(np.int64) for k in range(4)]
        ends, numbers = np.cumsum(size * ~lost).tolist(), chosen.tolist()
        groups = ["".join([self.groups[x] for x in numbers[i:j]])[:-1] for i, j in zip([0, *ends], ends)]

        owner = np.repeat(owner, self.counts[chosen, 3])
        links, times = np.unique(self.links_of(chosen) + (owner << 2 * PAIR_BITS), return_counts=True)
        columns = (links >> PAIR_BITS) % (1 << PAIR_BITS), links % (1 << PAIR_BITS), times
        pairs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in columns], ["a", "b", "times"])
        cuts = np.searchsorted(links >> 2 * PAIR_BITS, np.arange(n + 1)).astype(np.int32)
        return [*map(pa.array, totals), pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(cuts), pairs)]


def align_tokens(docs: DataFrame, bpe_path: str, pieces_path: str, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Align the ids that two tokenizers give a space followed by each text.

    ``bpe_path`` names a byte-level BPE file of the tokenizers library (a) and
    ``pieces_path`` a sentencepiece model that adds the space itself (b); the
    driver reads both.  Returns a row for each input row: the columns in
    ``carry``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups``
    (``a1,a2|b1;a3|b2,b3``: ids in order) and ``links`` (distinct id pairs
    ``a``, ``b`` with the ``times`` they are linked in the text).

    Special tokens' strings are ordinary text.  A null or empty text, or one
    whose bytes either tokenizer does not give back, has no tokens: counts are
    0, ``groups`` and ``links`` are empty.
    """
    read = docs.sparkSession.sparkContext.broadcast([open(path, "rb").read() for path in (bpe_path, pieces_path)])
    rows = docs.select(
        F.col(text).alias("text"), F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)]).alias("row")
    )

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        aligner = Aligner(*read.value)
        for batch in batches:
            for row, data, offsets in T.text_blocks(batch.column(0), ALIGNED_BYTES):
                whole = data.tobytes()
                texts = [whole[a:b].decode() for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(row, len(texts)), *aligner.texts(texts)], ["row", *COUNTS, "groups", "links"]
                )

    result = rows.mapInArrow(aligned, f"row {rows.schema['row'].dataType.simpleString()}, {SCHEMA}")
    return result.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(carry)], *COUNTS, "groups", "links")


def pair_counts(links: DataFrame) -> DataFrame:
    """``docs``, the number of documents that link each pair ``a``, ``b``, and
    whether that is the highest of all pairs with this ``a`` (``best``)."""
    counts = stored(links.groupBy("a", "b").agg(F.count("*").alias("docs")))
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return stored(counts.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best")))


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by ``n_best`` (links whose pair is the best of its ``a``) and
    ``count_sum`` (the number of documents with the pair, summed over links).

    The most frequent pairs, at most 524,288, are broadcast; the others are found
    by a shuffled join.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()))
    links = rows.select("_row", F.inline("links"))
    pairs = pair_counts(links)
    size = F.floor(F.log2("docs")).cast("int")
    sizes = dict(pairs.groupBy(size.alias("size")).count().collect())
    least = next((s + 1 for s in sorted(sizes, reverse=True) if sum(n for x, n in sizes.items() if x >= s) > MOST_BROADCAST), 0)
    frequent, rare = F.broadcast(pairs.where(size >= least)), pairs.where(size < least)
    found = links.join(frequent, ["a", "b"])
    if least:
        found = found.union(links.join(frequent, ["a", "b"], "left_anti").join(rare, ["a", "b"]).select(found.columns))
    sums = found.groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")
    )
    none = F.lit(0).cast("long")
    scored = rows.drop("links").join(sums, "_row", "left").drop("_row")
    return scored.withColumns({c: F.coalesce(c, none) for c in ("n_best", "count_sum")})
