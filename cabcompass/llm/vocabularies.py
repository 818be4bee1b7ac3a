"""Public pretrained tokenizer files. They are read on the machine that submits the job and never trained here."""

import os
from pathlib import Path

import regex
import sentencepiece

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# Token id appended to each document in packed sequences.
END_OF_DOCUMENT = 2

_LETTER_PIECE_PATTERN = regex.compile(r" ?[\p{L}\p{M}]+")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the `TOKENIZER_DIR` environment variable."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], name))


def load_letter_pieces(model_file: str) -> list[bytes]:
    """Load the SentencePiece pieces that can occur in lowercase words, UTF-8 encoded, plus all single bytes.

    Word-initial pieces start with a space.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (
        model.id_to_piece(piece_id).replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
        for piece_id in range(len(model))
    )
    letter_pieces = {
        piece.encode()
        for piece in pieces
        if _LETTER_PIECE_PATTERN.fullmatch(piece) and piece == piece.lower()
    }
    return sorted(letter_pieces | {bytes([byte]) for byte in range(256)})
