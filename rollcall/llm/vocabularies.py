"""Load pretrained tokenizer vocabularies. Each file is read once on the driver and shipped to the executors."""

import base64
import os
from pathlib import Path

import sentencepiece

CONTINUATION_PREFIX = "##"
_WORD_START = "▁"


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return Path(folder) / name


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read byte-level BPE ranks from a file with one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_word_pieces(path: Path | str) -> list[str]:
    """Read a WordPiece vocabulary, where continuation pieces are prefixed with ``##``.

    Accepts a text file with one piece per line or a SentencePiece ``.model``. SentencePiece tokens with the
    word-start marker become word-initial pieces and the rest become continuations; single characters become both.
    """
    if Path(path).suffix != ".model":
        return Path(path).read_text(encoding="utf-8").split("\n")
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    pieces = set()
    for piece_id in range(model.vocab_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        if piece.startswith(_WORD_START) or len(piece) == 1:
            pieces.add(piece.removeprefix(_WORD_START))
        if not piece.startswith(_WORD_START):
            pieces.add(CONTINUATION_PREFIX + piece)
    return sorted(piece for piece in pieces if piece and _WORD_START not in piece)
