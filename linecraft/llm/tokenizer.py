"""Byte-level BPE encoding from a ``tokenizers`` JSON file, on executors that need not see that file.

The driver reads the file once and ships its text inside the task; each worker process builds the encoder once.
``tiktoken`` does the encoding: with the vocabulary's ids as merge ranks it gives the same ids as the ``tokenizers``
library and is several times faster.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import tiktoken

#: Splits text into the pieces that are merged on their own; possessive, so a long run never backtracks.
SPLIT = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")


def default_path(name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_spec(path: str) -> str:
    """The file's text, after checking that it describes the kind of tokenizer handled here."""
    with open(path, encoding="utf-8") as f:
        spec = f.read()
    parsed = json.loads(spec)
    pre = parsed.get("pre_tokenizer") or {}
    if parsed["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space"):
        raise ValueError(f"{path} is no byte-level BPE vocabulary without prefix space")
    return spec


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character: itself, or 256 and up in byte order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def encoder(spec: str) -> tiktoken.Encoding:
    """The encoder of one vocabulary; special strings inside texts become their ids with ``allowed_special='all'``."""
    parsed = json.loads(spec)
    byte = _byte_of_char()
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(byte[c] for c in piece): i for piece, i in parsed["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
