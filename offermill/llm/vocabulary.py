"""Loader for a pretrained byte-level BPE vocabulary."""

import base64
import os
from pathlib import Path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_pieces(path: str | None = None) -> list[bytes]:
    """Read the token byte strings from a `.tiktoken` rank file, ordered by token id.

    Defaults to `MULTILINGUAL_RANKS` in the `TOKENIZER_DIR` directory. The file is read on the
    machine that submits the job, so executors do not need a copy.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    entries = (line.split() for line in file.read_bytes().splitlines() if line)
    pieces_by_rank = {int(rank): base64.b64decode(piece) for piece, rank in entries}
    pieces = [pieces_by_rank.get(rank) for rank in range(len(pieces_by_rank))]
    if not all(pieces) or sum(len(piece) == 1 for piece in pieces) != 256:
        raise ValueError(
            f"{file} must have ranks without gaps and a piece for every byte"
        )
    return pieces
