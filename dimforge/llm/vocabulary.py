"""Byte-level byte-pair vocabularies, read from a tokenizer's JSON file."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

#: How byte-level tokenizers split a text before merging: endings, letters, digits, other signs, blanks.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in the file: itself if printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@dataclass(frozen=True)
class Vocabulary:
    """ids: bytes of each token; merges: pairs of ids by rank; special: texts that are one token each."""

    ids: dict[bytes, int]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file; anything but a plain byte-level byte-pair model raises ValueError."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = model["type"] == "BPE" and before.get("type") == "ByteLevel" and not before.get("add_prefix_space")
    if not plain or spec.get("normalizer") or model.get("ignore_merges") or model.get("end_of_word_suffix"):
        raise ValueError(f"{path}: only byte-level byte-pair tokenizers without normaliser are supported")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _printable_bytes()
    vocab = model["vocab"]
    ids = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in special}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    return Vocabulary(ids, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], special)
