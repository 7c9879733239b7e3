"""Load pretrained tokenizers from a vocabulary file whose contents are serialized with the job."""

import base64
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

import numpy as np

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern for GPT-2-style byte-level BPE. The atomic group is only a performance optimization.
SPLIT_PATTERN = r"""(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# SPLIT_PATTERN overflows tiktoken's stack on a million consecutive spaces, so very long texts are encoded in chunks.
# Chunks end after a word where possible, which leaves the tokenization unchanged.
_PIECE = re.compile(r"(?s).{1,500000}(?:\Z|(?<=\S)(?= ))|.{500000}")


class Encoder(NamedTuple):
    """A loaded tokenizer. ``encode`` treats special token strings as ordinary text. All ids are below ``id_count``."""

    encode: Callable[[str], Sequence[int]]
    end_of_text: int
    id_count: int


@dataclass(frozen=True)
class Tokenizer:
    """A ``.tiktoken`` rank file, a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file."""

    file_name: str
    content: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> "Tokenizer":
        """Read a tokenizer file on the driver. Defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        if path.suffix not in _LOADERS:
            raise ValueError(
                f"A tokenizer's file name must end in one of {', '.join(_LOADERS)}."
            )
        return cls(path.name, path.read_bytes())

    def load(self) -> Encoder:
        """Load the tokenizer. Only the library for its format needs to be installed."""
        return _LOADERS[Path(self.file_name).suffix](self.content)


def _load_tiktoken(content: bytes) -> Encoder:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    special_tokens = {END_OF_TEXT: max(ranks.values()) + 1}
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )

    def encode(text: str) -> np.ndarray:
        chunks = _PIECE.findall(text) or [""]
        return np.concatenate(
            [encoding.encode_to_numpy(chunk, disallowed_special=()) for chunk in chunks]
        )

    return Encoder(encode, encoding.eot_token, encoding.n_vocab)


def _load_huggingface(content: bytes) -> Encoder:
    import tokenizers

    model = tokenizers.Tokenizer.from_buffer(content)
    model.add_special_tokens([END_OF_TEXT])
    model.encode_special_tokens = True
    model.no_truncation()
    model.no_padding()
    end_of_text = model.token_to_id(END_OF_TEXT)
    return Encoder(
        lambda text: model.encode(text, add_special_tokens=False).ids,
        end_of_text,
        model.get_vocab_size(),
    )


def _load_sentencepiece(content: bytes) -> Encoder:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return Encoder(model.encode, model.eos_id(), model.vocab_size())


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_huggingface,
    ".model": _load_sentencepiece,
}
