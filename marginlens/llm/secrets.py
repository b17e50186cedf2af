"""Finding credentials in texts.

Three patterns catch what is written like a credential. A token-efficiency test
adds strings that only look random: ordinary words cost a subword tokenizer few
tokens, random characters cost one token for every one or two of them.
"""

from __future__ import annotations

import base64
import os
import re

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from marginlens.llm.corpus import add_columns

#: Kinds of spans, in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "random")
#: A run of at least MIN_RANDOM characters is random when a token covers fewer than this many characters.
MAX_CHARS_PER_TOKEN = 2.0
MIN_RANDOM = 16

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RANDOM},}}")
#: Digests (MD5, SHA-1, SHA-256, SHA-512 in hex), UUIDs, and numbers with separators.
KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+)"
)
#: The vocabulary's split pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a ``.tiktoken`` rank file."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def secret_spans(text: str | None, encoding: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """(start, end, number of its kind) of every secret in a text, in order."""
    if not text:
        return []
    spans = []
    low = text.lower()
    if any(word in low for word in ASSIGN_WORDS):
        spans += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    runs = [m.span() for m in RUN.finditer(text)]
    # Hexadecimal digits are a part of the characters of runs, so long ones lie within a run.
    spans += [(*m.span(), 2) for a, b in runs if b - a >= 24 for m in HEX.finditer(text, a, b) if m.end() - m.start() >= 24]
    base, i, reach = sorted(spans), 0, 0
    for a, b in runs:
        # Both lists are in order: of the spans that start before the run's end, does any reach into it?
        while i < len(base) and base[i][0] < b:
            reach = max(reach, base[i][1])
            i += 1
        run = text[a:b]
        if reach > a or KNOWN.fullmatch(run):
            continue
        if len(run) < MAX_CHARS_PER_TOKEN * len(encoding.encode_ordinary(run)):
            spans.append((a, b, 3))
    return sorted(spans)


def find_secrets(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``docs`` with ``secrets``: array of (kind, start, end) in the order of the text.

    Offsets are code points, end exclusive. Kinds are ``assign`` (a value of six or
    more characters given to a name such as ``password``), ``access`` (access key
    ids), ``hex`` (24 or more lower-case hexadecimal digits) and ``random``: runs of
    16 or more characters that cover fewer than two characters per token of the
    vocabulary in ``ranks_file`` (by default ``byte_bpe_50k.tiktoken`` in the folder
    that TOKENIZER_DIR names), touch no other span, and are no known digest, UUID
    or plain number.

    Null and empty texts have no secrets. Repeated rows are kept, each with its own
    result; a column named ``secrets`` is replaced.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def start():
        encoding = load_encoding(path)

        def compute(texts: pa.Array) -> dict[str, list]:
            return {"secrets": [
                [{"kind": KINDS[k], "start": a, "end": b} for a, b, k in secret_spans(text, encoding)] for text in texts.to_pylist()
            ]}

        return compute

    return add_columns(docs, "text", "secrets array<struct<kind:string,start:int,end:int>>", start)
