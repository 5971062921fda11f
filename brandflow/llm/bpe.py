"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

Spark hands each task a share of the documents.  There a text is cut before
every run of white space, where no piece of the split pattern can cross, and
only distinct stretches that the worker has not met before are encoded: their
bytes become (word, position, token) rows, and a recursive query joins them with
the merge table and contracts each word's leftmost pair of lowest rank until
none is left.  Words of more than 256 bytes, such as long runs of blanks, are
contracted in the same order outside the query.  An ordered aggregation turns tokens back into bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from brandflow.llm import text_arrays as T

# The split pattern published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WORDS_PER_QUERY = 20_000
LONG_WORD = 256
MOST_REMEMBERED = 48 << 20
BLOCK_BYTES = 3 << 19

# ``top`` is the best (rank, position) of a word's last step as one number; it is
# null in the step that finds no pair to merge.
# Pairs look for their rank without the word's list, which would be copied for each.
MERGE_SQL = """
with recursive state(word, tokens, top) as (
  select word, list(token order by pos), 0::bigint from starts group by word
  union all
  select word,
    case when best is null then tokens
      else tokens[: (best & 4294967295) - 1] || [(best >> 32)::int] || tokens[(best & 4294967295) + 2 :] end,
    best
  from (select word, tokens from state where top is not null)
  left join (
    select word, min((merged::bigint << 32) + pos) as best
    from (
      select word, unnest(tokens[:-2]) as a, unnest(tokens[2:]) as b, generate_subscripts(tokens[2:], 1) as pos
      from state where top is not null
    )
    join merges on pair = (a::bigint << 32) + b
    group by word
  ) using (word)
)
select word, unnest(tokens) as token, generate_subscripts(tokens, 1) as pos from state where top is null
"""
DECODE_SQL = """
select word, count(*)::int as n, string_agg(hex, '' order by pos) as hex, list(token order by pos) as tokens
from encoded join vocabulary using (token) group by word order by word
"""


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def _vocabulary(ranks: bytes) -> tuple[dict[bytes, int], dict[int, bytes], dict[str, pa.Table]]:
    """Ranks by token, tokens by rank, and the tables of the queries; all that a worker keeps between tasks."""
    found = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    merges = [
        ((found[token[:cut]] << 32) + found[token[cut:]], rank)
        for token, rank in found.items()
        for cut in range(1, len(token))
        if token[:cut] in found and token[cut:] in found
    ]
    return found, {rank: token for token, rank in found.items()}, {
        "merges": pa.table({"pair": [m[0] for m in merges], "merged": pa.array([m[1] for m in merges], pa.int32())}),
        "vocabulary": pa.table({"token": pa.array(found.values(), pa.int32()), "hex": [x.hex() for x in found]}),
    }


def merge_long(tokens: list[int], texts: list[bytes], ranks: dict[bytes, int]) -> list[int]:
    """Contract pairs as the query does, lowest rank first and leftmost of equals, for a very long word.

    The query visits a whole word for each merge; here the pairs wait in a heap, and
    a merge changes its neighbours only.
    """
    n = len(tokens)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    rank = lambda i: ranks.get(texts[i] + texts[after[i]]) if after[i] < n else None
    waiting = [(found, i, len(texts[i]) + len(texts[i + 1])) for i in range(n - 1) if (found := rank(i)) is not None]
    heapify(waiting)
    while waiting:
        merged, i, size = heappop(waiting)
        # A pair whose place has changed since, by size or rank, is out of date.
        if tokens[i] < 0 or after[i] >= n or len(texts[i]) + len(texts[after[i]]) != size or rank(i) != merged:
            continue
        gone = after[i]
        texts[i], tokens[i], tokens[gone], after[i] = texts[i] + texts[gone], merged, -1, after[gone]
        if after[i] < n:
            before[after[i]] = i
        for j in (before[i], i):
            if j >= 0 and (found := rank(j)) is not None:
                heappush(waiting, (found, j, len(texts[j]) + len(texts[after[j]])))
    return [x for x in tokens if x >= 0]


class Encoder:
    """Encodes distinct stretches of text, and remembers them by hash until the task ends."""

    def __init__(self, ranks: bytes):
        self.ranks, self.texts, tables = _vocabulary(ranks)
        self.bytes = np.array([self.ranks[bytes([x])] for x in range(256)], np.int32)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        for name, table in tables.items():
            self.db.register("given", table)
            self.db.execute(f"create table {name} as from given")
        self.forget()

    def forget(self) -> None:
        self.sorted, self.order = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.n_tokens = self.n_bytes = np.zeros(0, np.int64)
        self.tokens, self.decoded = np.zeros(0, np.int32), np.zeros(0, np.uint8)

    def remembered(self) -> int:
        """Bytes that the known stretches take."""
        held = (self.sorted, self.order, self.n_tokens, self.n_bytes, self.tokens, self.decoded)
        return sum(x.nbytes for x in held)

    def _pieces(self, pieces: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
        """Tokens and decoded bytes of each piece."""
        long = {i: x for i, x in enumerate(pieces) if len(x) > LONG_WORD}
        short = self._short_pieces([x for x in pieces if len(x) <= LONG_WORD])
        for i in range(len(pieces)):
            if i in long:
                tokens = merge_long(self.bytes[np.frombuffer(long[i], np.uint8)].tolist(), [bytes([x]) for x in long[i]], self.ranks)
                yield np.array(tokens, np.int32), b"".join([self.texts[x] for x in tokens])
            else:
                yield next(short)

    def _short_pieces(self, pieces: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
        for begin in range(0, len(pieces), WORDS_PER_QUERY):
            part = pieces[begin : begin + WORDS_PER_QUERY]
            # A piece that is a token itself starts, and ends, as that token.
            start = [[self.ranks[x]] if x in self.ranks else self.bytes[np.frombuffer(x, np.uint8)] for x in part]
            length = np.array([len(x) for x in start])
            word = np.repeat(np.arange(len(part), dtype=np.int32), length)
            pos = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
            self.db.register(
                "starts", pa.table({"word": word, "pos": pos, "token": np.concatenate(start).astype(np.int32)})
            )
            self.db.execute(f"create or replace temp table encoded as {MERGE_SQL}")
            result = self.db.sql(DECODE_SQL).to_arrow_table()
            tokens = result["tokens"].combine_chunks().flatten().to_numpy()
            ends = np.cumsum(result["n"].to_numpy())
            for at, hexed in enumerate(result["hex"].to_pylist()):
                yield tokens[ends[at - 1] if at else 0 : ends[at]], bytes.fromhex(hexed)

    def learn(self, hashes: np.ndarray, stretches: list[bytes]) -> None:
        """Encode new stretches of text, given with their hashes."""
        split = [[x.encode() for x in self.pattern.findall(stretch.decode())] for stretch in stretches]
        pieces = list({piece: None for parts in split for piece in parts})
        known = dict(zip(pieces, self._pieces(pieces)))
        found = [known[piece] for parts in split for piece in parts]
        owner = np.repeat(np.arange(len(split)), [len(parts) for parts in split])
        n_tokens = np.bincount(owner, [len(tokens) for tokens, _ in found], len(split)).astype(np.int64)
        n_bytes = np.bincount(owner, [len(decoded) for _, decoded in found], len(split)).astype(np.int64)
        at = np.searchsorted(self.sorted, hashes)
        self.order = np.insert(self.order, at, len(self.sorted) + np.arange(len(hashes)))
        self.sorted = np.insert(self.sorted, at, hashes)
        self.n_tokens = np.concatenate([self.n_tokens, n_tokens])
        self.n_bytes = np.concatenate([self.n_bytes, n_bytes])
        self.tokens = np.concatenate([self.tokens, *[tokens for tokens, _ in found]])
        self.decoded = np.concatenate([self.decoded, np.frombuffer(b"".join(decoded for _, decoded in found), np.uint8)])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each known stretch; those unknown get -1."""
        if not len(self.sorted):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        return np.where(self.sorted[at] == hashes, self.order[at], -1)


# White space outside ASCII ends, in UTF-8, with one of these bytes before its last.
_MAYBE_SPACE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])


def _stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts, and white space after other characters, begin."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    begins = np.zeros(len(data), bool)
    begins[1:] = space[1:] & ~space[:-1]
    begins[2:] &= ~(_MAYBE_SPACE[data[:-2]] & (data[1:-1] >= 0x80))
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(begins)


def _gather(values: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The runs of ``values`` numbered ``chosen``, one after the other."""
    ends = np.cumsum(lengths)
    length = lengths[chosen]
    out = np.cumsum(length)
    return values[np.arange(int(out[-1]) if len(out) else 0) + np.repeat(ends[chosen] - out, length)]


def _encode(encoder: Encoder, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    begins = _stretches(data, offsets)
    ends = np.append(begins[1:], len(data))[: len(begins)]
    hashes = T.word_hashes(data, begins, ends)
    distinct, at, number = np.unique(hashes, return_index=True, return_inverse=True)
    new = encoder.find(distinct) < 0
    if new.any():
        if encoder.remembered() > MOST_REMEMBERED:
            encoder.forget()
            new[:] = True
        encoder.learn(distinct[new], [data[begins[i] : ends[i]].tobytes() for i in at[new]])
    chosen = encoder.find(distinct)[number]
    texts = np.searchsorted(begins, offsets)
    columns = []
    for values, lengths in ((encoder.tokens, encoder.n_tokens), (encoder.decoded, encoder.n_bytes)):
        cuts = np.concatenate([[0], np.cumsum(lengths[chosen])])[texts].astype(np.int32)
        columns.append((cuts, _gather(values, lengths, chosen)))
    (token_cuts, tokens), (byte_cuts, decoded) = columns
    return (
        pa.ListArray.from_arrays(pa.array(token_cuts), pa.array(tokens)),
        pa.Array.from_buffers(pa.binary(), len(texts) - 1, [None, pa.py_buffer(byte_cuts), pa.py_buffer(decoded)]),
    )


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Token ids of every text, and the bytes they decode to.

    Returns the columns in ``carry``, ``tokens`` (array<int>) and ``decoded``
    (binary), a row for each input row.  ``ranks_path`` names a rank file that
    the driver can read.  Special tokens' strings are ordinary text.  A null or
    empty text has no tokens.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    rows = docs.select(
        F.col(text).alias("text"), F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)]).alias("row")
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in batches:
            for row, data, offsets in T.text_blocks(batch.column(0), BLOCK_BYTES):
                columns = _encode(encoder, data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(row, len(offsets) - 1), *columns], ["row", "tokens", "decoded"]
                )
        encoder.db.close()

    schema = rows.select("row").schema.add("tokens", ArrayType(IntegerType())).add("decoded", "binary")
    return rows.mapInArrow(encode, schema).select(
        *[F.col(f"row.c{i}").alias(c) for i, c in enumerate(carry)], "tokens", "decoded"
    )
