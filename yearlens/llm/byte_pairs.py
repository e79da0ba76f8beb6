"""Byte-level BPE tokens by a lazily determinised finite-state transducer.

A sequence of tokens is the encoding of its bytes exactly when every two neighbours encode
to themselves. So each prefix of a word has one possible last token, and a machine that
reads bytes only has to remember, for every place where a token may still be open, how far
that token has come and which token precedes it. Those memories are the states. Their
transitions are worked out when first met and kept. Each transition puts out the token that
ends at its byte, if any; looking ahead by at most the longest token's length settles which
of these the encoding uses.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, types as T

from yearlens.llm.words import text_slices

#: How a text is split before merging; no token crosses these pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries kept in each worker: transitions and pairs, and words.
KEPT_STATES, KEPT_WORDS = 800_000, 400_000
#: Longest word that is kept, in characters; longer ones are encoded each time.
LONGEST_KEPT = 100


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file from the driver's disk: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBPE:
    """Encoder and decoder for one vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.trie: list[dict[int, int]] = [{}]   # node: byte -> node
        self.ending: list[int | None] = [None]    # node: the token that ends there
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                if byte not in self.trie[node]:
                    self.trie[node][byte] = len(self.trie)
                    self.trie.append({})
                    self.ending.append(None)
                node = self.trie[node][byte]
            self.ending[node] = rank
        self._forget()
        self.words: dict[str, str] = {}
        self.older: dict[str, str] = {}

    def _forget(self) -> None:
        # A state is a tuple of (trie node of an open token, token before it or -1).
        self.states: list[tuple[tuple[int, int], ...]] = [((0, -1),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}
        self.stable: dict[tuple[int, int], bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """Tokens by merging the lowest-ranked neighbours first, as the ranks define it."""
        get, never = self.ranks.get, 1 << 60
        parts = [data[i:i + 1] for i in range(len(data))]
        ranks = [get(data[i:i + 2], never) for i in range(len(data) - 1)]
        while ranks and (least := min(ranks)) < never:
            at = ranks.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = get(parts[at - 1] + parts[at], never)
            if at < len(ranks):
                ranks[at] = get(parts[at] + parts[at + 1], never)
        return [self.ranks[part] for part in parts]

    def _follows(self, before: int, token: int) -> bool:
        """Whether a token may come after another one, or first (``before`` is -1)."""
        pair = (before, token)
        known = self.stable.get(pair)
        if known is None:
            joined = self.tokens.get(before, b"") + self.tokens[token]
            known = before < 0 or joined not in self.ranks
            known = self.stable[pair] = known and self.merge(joined) == [t for t in pair if t >= 0]
        return known

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """Work out a transition: the next state and the token that ends at the byte, or -1."""
        following, ended = [], -1
        for node, before in self.states[state]:
            node = self.trie[node].get(byte)
            if node is None:
                continue
            token = self.ending[node]
            if ended < 0 and token is not None and self._follows(before, token):
                ended = token
            if self.trie[node]:
                following.append((node, before))
        if ended >= 0:
            following.append((0, ended))
        following = tuple(following)
        if following not in self.numbers:
            self.numbers[following] = len(self.states)
            self.states.append(following)
        self.moves[state << 8 | byte] = out = (self.numbers[following], ended)
        return out

    def encode_bytes(self, data: bytes) -> list[int]:
        """Encode one piece. A piece that is itself in the vocabulary is that token."""
        if data in self.ranks:
            return [self.ranks[data]]
        if len(self.moves) > KEPT_STATES or len(self.stable) > KEPT_STATES:
            self._forget()
        ended, state, moves = [], 0, self.moves
        for byte in data:
            state, token = moves.get(state << 8 | byte) or self._move(state, byte)
            ended.append(token)
        out, at = [], len(data)
        while at:
            out.append(ended[at - 1])
            at -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode_decimal(self, text: str) -> str:
        """Encode a whole text; decimal ids joined by one space."""
        words, pieces = self.words, self.pieces(text)
        try:
            return " ".join([words[piece] for piece in pieces])
        except KeyError:
            pass
        if len(words) > KEPT_WORDS:  # keep what was used since the last such change
            self.older, self.words = words, {}
            words = self.words
        long = {}
        for piece in set(pieces).difference(words):
            kept = words if len(piece) <= LONGEST_KEPT else long
            kept[piece] = self.older.get(piece) or " ".join(map(str, self.encode_bytes(piece.encode())))
        return " ".join([words.get(piece) or long[piece] for piece in pieces])

    def encode(self, text: str) -> list[int]:
        return [int(i) for i in self.encode_decimal(text).split()]

    def decode_bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_stream(self, ids: Iterable[int], at_once: int = 1) -> Iterator[str]:
        """Decode ids, ``at_once`` for each piece; characters appear once their last byte has come.

        Bytes that are not UTF-8 become the replacement character.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        ids = iter(ids)
        while some := list(islice(ids, at_once)):
            if part := machine.decode(self.decode_bytes(some)):
                yield part
        if part := machine.decode(b"", final=True):
            yield part


def _encoder(shared, held: list[ByteBPE]) -> ByteBPE:
    if not held:
        held.append(ByteBPE(shared.value))
    return held[0]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], column: str = "token_ids") -> DataFrame:
    """Add each text's token ids (array of int) to all columns of ``docs``.

    A null or empty text has no tokens. A column that already has the result's name is
    replaced.
    """
    shared, docs = docs.sparkSession.sparkContext.broadcast(ranks), docs.drop(column)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[ByteBPE] = []
        for batch in batches:
            for piece in text_slices(batch):
                bpe = _encoder(shared, held)
                ids = [bpe.encode(text or "") for text in piece.column("text").to_pylist()]
                yield piece.append_column(column, pa.array(ids, pa.list_(pa.int32())))

    return docs.mapInArrow(encoded, T.StructType([*docs.schema, T.StructField(column, T.ArrayType(T.IntegerType()))]))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one
    space) and ``decoded_sha256`` (of the text as it is decoded, piece by piece), one row per input row. A null text
    counts as empty: no tokens, and the digests of nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[ByteBPE] = []
        for batch in batches:
            for piece in text_slices(batch):
                bpe = _encoder(shared, held)
                counts, coded, decoded = [], [], []
                for text in piece.column("text").to_pylist():
                    ids = bpe.encode_decimal(text or "")
                    parts = ids.split()
                    counts.append(len(parts))
                    coded.append(hashlib.sha256(ids.encode()).hexdigest())
                    digest = hashlib.sha256()
                    for part in bpe.decode_stream(map(int, parts), 1000):
                        digest.update(part.encode())
                    decoded.append(digest.hexdigest())
                yield pa.record_batch([piece.column("doc_id"), pa.array(counts, pa.int64()), pa.array(coded, pa.string()),
                                       pa.array(decoded, pa.string())],
                                      names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
