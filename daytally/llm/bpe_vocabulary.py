"""The vocabulary of a byte-level BPE tokenizer, read from a rank file."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MULTILINGUAL_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank. The rank is both the token id and its merge priority."""

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(
        cls, filename: str = MULTILINGUAL_VOCAB_FILE, folder: str | None = None
    ) -> Vocabulary:
        """Load a file with a base64 token and rank per line. `folder` defaults to `$TOKENIZER_DIR`."""
        folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
        if not folder:
            raise ValueError(
                f"Give the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        entries = map(
            bytes.split, filter(None, Path(folder, filename).read_bytes().splitlines())
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield every valid merge as a tuple of left, right and merged token ranks."""
        for token, rank in self.ranks.items():
            for split_pos in range(1, len(token)):
                if token[:split_pos] in self.ranks and token[split_pos:] in self.ranks:
                    yield self.ranks[token[:split_pos]], self.ranks[
                        token[split_pos:]
                    ], rank
