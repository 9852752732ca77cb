"""A public byte-level BPE vocabulary, read on the driver and shipped to the tasks as bytes."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from pathlib import Path

import regex

#: How a text is cut before merges apply.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The vocabulary's only special token.
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256
LONG_SPACE = regex.compile(r"\s{1000,}")


def rank_file(folder: str | None = None) -> bytes:
    """The vocabulary as lines of a base64 piece and its id; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes()


@lru_cache(maxsize=1)
def pieces(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken

    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=pieces(ranks), special_tokens={})


def encode(ranks: bytes, text: str) -> list[int]:
    """The ids of a text. The name of the special token stands for the token, also within a text.

    Long runs of white space are one piece each but for their last character; they are cut out
    beforehand, as the pattern above would need too much memory for them.
    """
    encoding, ids = _encoding(ranks), []
    for i, part in enumerate(text.split(SPECIAL)):
        if i:
            ids.append(SPECIAL_ID)
        at = 0
        for run in LONG_SPACE.finditer(part):
            end = run.end() - (run.end() < len(part))
            ids += encoding.encode_ordinary(part[at : run.start()])
            ids += encoding._encode_single_piece(part[run.start() : end])
            at = end
        ids += encoding.encode_ordinary(part[at:])
    return ids
