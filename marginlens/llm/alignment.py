"""Which tokens of two tokenizers cover the same bytes of a text.

Each tokenizer gives a sparse incidence matrix of tokens by bytes. The product of the
first with the transpose of the second, computed row by row, links every two tokens
that overlap. Where tokens of both end at the same byte, the text falls into groups;
products of the incidence matrices of tokens by groups link the tokens that share one.

Words repeat, and both tokenizers treat a word alike wherever it stands, so each
distinct word of a block is aligned once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marginlens.llm.blocks import block_schema, key_totals, packed, stored_blocks, unpacked, with_totals

#: Characters that the first tokenizer takes as white space; words may start at the first two only.
SPACE = " \n\t\r\x0b\x0c\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the white space before it. Other white space than blanks and line ends never parts words.
WORD = re.compile(f"[ \n][{SPACE}]*[^{SPACE}]*(?:[{SPACE[2:]}][{SPACE}]*[^{SPACE}]*)*")
#: Bytes of distinct words aligned at a time, and links in one row of a stored block.
SLICE_BYTES = 1 << 17
ROW_LINKS = 1 << 20

COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_shared")
DOCUMENTS = pa.schema({
    "doc_id": pa.int64(), **{c: pa.int64() for c in COUNTS}, "groups_sha256": pa.string(),
    "words": pa.binary(), "word_links": pa.binary(), "links": pa.binary(), "row": pa.int32(),
})
BLOCKS = block_schema(pa.int64(), DOCUMENTS)
ALIGNED = pa.schema({
    "doc_id": pa.int64(), **{c: pa.int64() for c in COUNTS}, "n_best": pa.int64(), "count_sum": pa.int64(), "groups_sha256": pa.string(),
})


@dataclass
class Csr:
    """A sparse matrix by rows: row i has ``columns[starts[i]:starts[i + 1]]``, and the values there."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def times(self, other: Csr) -> Csr:
        """The product with another matrix: each entry of a row adds its multiple of a row of ``other``."""
        first, sizes = other.starts[self.columns], np.diff(other.starts)[self.columns]
        at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        keys = np.repeat(self.rows(), sizes) * other.width + other.columns[at]
        values = np.repeat(self.values, sizes) * other.values[at]
        if len(keys) and (np.diff(keys) < 0).any():
            order = np.argsort(keys, kind="stable")
            keys, values = keys[order], values[order]
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        starts = np.searchsorted(keys[new], np.arange(len(self.starts)) * other.width)
        return Csr(starts, keys[new] % max(1, other.width), np.add.reduceat(values, new) if len(new) else values, other.width)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The product with a vector."""
        return np.bincount(self.rows(), self.values * weights[self.columns], len(self.starts) - 1).astype(np.int64)


def runs(sizes: np.ndarray) -> Csr:
    """Tokens by bytes: each token covers as many bytes as it is long."""
    total = int(sizes.sum())
    return Csr(np.concatenate([[0], np.cumsum(sizes)]), np.arange(total), np.ones(total, np.int64), total)


def owners(places: np.ndarray, width: int) -> Csr:
    """A matrix with a single 1 in each row."""
    return Csr(np.arange(len(places) + 1), places, np.ones(len(places), np.int64), width)


def transposed_owners(places: np.ndarray, width: int) -> Csr:
    """The transpose of such a matrix, for places in ascending order."""
    return Csr(np.searchsorted(places, np.arange(width + 1)), np.arange(len(places)), np.ones(len(places), np.int64), len(places))


@dataclass
class Alignment:
    """Two tokenizations of the same bytes: the links of overlapping tokens, and the group of each token."""

    overlaps: Csr
    group_a: np.ndarray
    group_b: np.ndarray
    n_groups: int

    def shared(self) -> Csr:
        """The links of all tokens that share a group. Their number is the product of the tokens on both sides."""
        return owners(self.group_a, self.n_groups).times(transposed_owners(self.group_b, self.n_groups))

    def shared_counts(self) -> np.ndarray:
        """For each token of the first side its number of such links, without listing them."""
        sizes = transposed_owners(self.group_b, self.n_groups).sums(np.ones(len(self.group_b), np.int64))
        return owners(self.group_a, self.n_groups).sums(sizes)


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Align two tokenizations, given the byte lengths of their tokens."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    covering = np.repeat(np.arange(len(sizes_b)), sizes_b)  # the second side's token at each byte
    overlaps = runs(sizes_a).times(owners(covering, len(sizes_b)))
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    return Alignment(overlaps, np.searchsorted(common, ends_a), np.searchsorted(common, ends_b), len(common))


class TokenizerPair:
    """A byte-level tokenizer and a piece tokenizer that puts a blank before each text, applied to single words."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        signs = {sign: byte for byte, sign in enumerate(byte_signs())}
        tokens = self.a.get_vocab(with_added_tokens=True)
        self.bytes_a = [b""] * (max(tokens.values()) + 1)
        for token, number in tokens.items():
            self.bytes_a[number] = bytes(signs[c] for c in token) if all(c in signs for c in token) else token.encode()
        self.bytes_b = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        if any(re.search(rb"[^\s][ \n]", piece) for piece in self.bytes_b):
            raise ValueError(f"{pieces} has pieces that go beyond a word")
        self.blank = self.b.piece_to_id("▁")
        self.sizes_a, self.sizes_b = (np.array(list(map(len, t))) for t in (self.bytes_a, self.bytes_b))
        self.names_a = named(len(self.bytes_a), ",", "|")
        self.names_b = named(len(self.bytes_b), ",", ";")

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of words that each start with a blank or a line end, as they are inside a text."""
        a = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        # The piece tokenizer puts a blank before what it gets.
        b = self.b.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        b = [ids if w[0] == " " else ids[1:] for w, ids in zip(words, b)]
        return a, [ids or [self.blank] for ids in b]


def byte_signs() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def piece_bytes(piece: str) -> bytes:
    """The bytes that a piece stands for."""
    byte = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode("utf-8")


def named(size: int, *ends: str) -> np.ndarray:
    """The decimal names of all ids, once with each ending."""
    return np.array([[f"{i}{end}" for i in range(size)] for end in ends], object)


@dataclass
class AlignedWords:
    """Per word the counts of COUNTS, its groups as text, and its links as pairs of ids; ``valid`` if both sides give its bytes."""

    valid: np.ndarray
    counts: np.ndarray
    groups: list[str]
    link_starts: np.ndarray
    links: np.ndarray


def align_words(pair: TokenizerPair, words: list[str]) -> AlignedWords:
    """Align the tokens of each word; a word whose bytes get lost on either side has none."""
    ids_a, ids_b = pair.encode(words)
    valid = np.ones(len(words), bool)
    text = "".join(words).encode("utf-8")
    if b"".join(map(pair.bytes_a.__getitem__, chain(*ids_a))) != text or b"".join(map(pair.bytes_b.__getitem__, chain(*ids_b))) != text:
        for i, word in enumerate(words):
            sides = ((pair.bytes_a, ids_a[i]), (pair.bytes_b, ids_b[i]))
            if any(b"".join(map(table.__getitem__, ids)) != word.encode("utf-8") for table, ids in sides):
                valid[i], ids_a[i], ids_b[i] = False, [], []
    n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b))
    a, b = (np.fromiter(chain(*ids), np.int64, int(n.sum())) for ids, n in ((ids_a, n_a), (ids_b, n_b)))
    found = align(pair.sizes_a[a], pair.sizes_b[b])
    word_a, word_b = (np.repeat(np.arange(len(words)), n) for n in (n_a, n_b))
    # Both sides end with every word, so a group never reaches into the next one.
    group_word = np.zeros(found.n_groups, np.int64)
    group_word[found.group_a] = word_a
    rows = found.overlaps.rows()
    per_word = [
        n_a, n_b, np.bincount(group_word, minlength=len(words)), np.bincount(word_a[rows], minlength=len(words)),
        np.bincount(word_a, found.shared_counts(), len(words)),
    ]
    last_a, last_b = (np.diff(g, append=-1) != 0 for g in (found.group_a, found.group_b))
    order = np.argsort(np.concatenate([found.group_a * 2, found.group_b * 2 + 1]), kind="stable")
    names = np.concatenate([pair.names_a[last_a.astype(int), a], pair.names_b[last_b.astype(int), b]])[order].tolist()
    ends = np.cumsum(n_a + n_b).tolist()
    groups = ["".join(names[i:j]) for i, j in zip([0, *ends], ends)]
    return AlignedWords(
        valid, np.column_stack(per_word).astype(np.int64), groups,
        np.searchsorted(word_a[rows], np.arange(len(words) + 1)), a[rows] << 32 | b[found.overlaps.columns],
    )


def align_block(pair: TokenizerPair, docs: pa.Table) -> Iterator[dict]:
    """The rows of one stored block: its distinct links, the links of its words, and its documents."""
    places: dict[str, int] = {}
    doc_words = []
    for text in docs.column(1).to_pylist():
        found = WORD.findall(" " + text) if text else []
        doc_words.append(np.fromiter((places.setdefault(w, len(places)) for w in found), np.int32, len(found)))
    parts = [align_words(pair, part) for part in portions(list(places))] or [align_words(pair, [])]
    valid = np.concatenate([p.valid for p in parts])
    counts = np.concatenate([p.counts for p in parts])
    groups = [g for p in parts for g in p.groups]
    sizes = np.concatenate([np.diff(p.link_starts) for p in parts])
    keys, links = np.unique(np.concatenate([p.links for p in parts]), return_inverse=True)
    times = np.bincount(np.concatenate(kept := [w if valid[w].all() else w[:0] for w in doc_words]), minlength=len(places))
    uses = np.bincount(links, np.repeat(times, sizes), len(keys)).astype(np.int64)
    yield {"place": np.arange(len(keys)), "key": keys, "count": uses}
    for row, at in enumerate(range(0, len(links), ROW_LINKS)):
        yield {"row": [row], "links": [packed(links[at : at + ROW_LINKS])]}
    yield {"row": [-1], "word_links": [packed(sizes)]}
    totals = [counts[w].sum(0) for w in kept]
    text = ["".join(map(groups.__getitem__, w.tolist()))[:-1] for w in kept]
    yield {
        "doc_id": docs.column(0).combine_chunks(),
        **{c: [t[i] for t in totals] for i, c in enumerate(COUNTS)},
        "groups_sha256": [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in text],
        "words": [packed(w) for w in kept],
    }


def portions(words: list[str]) -> Iterator[list[str]]:
    """Words in portions of bounded size, one longer word aside."""
    sizes = np.cumsum([len(w) for w in words]) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(words)]
    return (words[i:j] for i, j in zip(cuts, cuts[1:]) if j > i)


def judge_block(docs: pa.Table, found: dict[str, np.ndarray]) -> pa.Table:
    """The documents of a block with what the corpus-wide counts of their links add up to."""
    rows = docs.select(["row", "links", "word_links", "words"]).to_pylist()
    parts = sorted((r["row"], r["links"] or r["word_links"]) for r in rows if r["row"] is not None)
    sizes = unpacked(parts[0][1])
    links = np.concatenate([unpacked(data) for _, data in parts[1:]] or [sizes[:0]])
    ends = np.cumsum(sizes)
    per_word = []
    for values in (found["best"], found["total"]):
        sums = np.concatenate([[0], np.cumsum(values[links], dtype=np.int64)])
        per_word.append(sums[ends] - sums[ends - sizes])
    sums = [[int(v[unpacked(r["words"])].sum()) for v in per_word] for r in rows if r["row"] is None]
    own = docs.filter(pa.array([r["row"] is None for r in rows]))
    for i, name in enumerate(("n_best", "count_sum")):
        own = own.append_column(name, pa.array([s[i] for s in sums], pa.int64()))
    return own.select(ALIGNED.names)


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens that two tokenizer files give each text of ``docs`` (doc_id, text).

    Returns per document its tokens ``n_a`` and ``n_b``, ``n_groups``, the links of
    overlapping tokens ``n_links`` and of tokens that share a group ``n_shared``, a
    digest of its groups, ``count_sum`` (over its links, how many links of the whole
    corpus join the same two ids) and ``n_best`` (its links with the id that is
    linked most often to their id of the second tokenizer, ties included).

    Both tokenizers see a blank and the text, and special tokens in it as plain text.
    Null and empty texts, and texts whose bytes a tokenizer changes, have no tokens:
    all counts are 0 and the digest is empty. Repeated rows each count and each have a
    row. Other columns are left out. An empty table gives no rows.
    """

    def start():
        pair = TokenizerPair(byte_level, pieces)
        return lambda block: align_block(pair, block)

    blocks = stored_blocks(docs.select(F.col("doc_id").cast("long"), "text"), start, BLOCKS, "aligned_blocks")
    totals = key_totals(blocks)
    second = F.col("key").bitwiseAND(0xFFFFFFFF)
    # One row per id of the second vocabulary, whatever the size of the corpus.
    highest = totals.groupBy(second.alias("second")).agg(F.max("total").alias("highest"))
    judged = totals.join(F.broadcast(highest), second == F.col("second"))
    judged = judged.select("key", "total", (F.col("total") == F.col("highest")).alias("best"))
    return with_totals(blocks, judged, judge_block, ALIGNED)
