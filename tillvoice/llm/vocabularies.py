"""A common interface for ``tokenizers`` and ``sentencepiece`` vocabulary files."""

import os
import re
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE, Unigram
from tokenizers.pre_tokenizers import ByteLevel

# Latin, Greek and Cyrillic letters, with an optional leading space.
_PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωА-я]+")

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


class JsonVocabulary:
    """A ``tokenizers`` vocabulary that encodes without special tokens, padding or truncation."""

    def __init__(self, path: Path):
        self._tokenizer = tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._passes_plain_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and not pre_tokenizer.add_prefix_space
            and not any(
                token == " " or _PLAIN_WORD.fullmatch(token) for token in added_tokens
            )
        )

    def __setstate__(self, state: dict) -> None:
        """Disable the word cache, which outlives the model and leaks memory in reused workers."""
        self.__dict__.update(state)
        if isinstance(model := self._tokenizer.model, BPE | Unigram):
            model._resize_cache(0)

    def spellings(self) -> list[str]:
        """Return the decoded text of every token."""
        ids = [[token] for token in range(self._tokenizer.get_vocab_size())]
        return [
            self._tokenizer.decode(token, skip_special_tokens=False) for token in ids
        ]

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(encoding) for encoding in self._encode(texts)]

    def ids(self, texts: list[str]) -> list[list[int]]:
        if not self._passes_plain_words:
            return [encoding.ids for encoding in self._encode(texts)]
        # Skip pre-tokenization for plain words: it only remaps their bytes but dominates runtime.
        plain_matches = [_PLAIN_WORD.fullmatch(text) for text in texts]
        fallback = iter(
            self._encode(
                [text for text, match in zip(texts, plain_matches) if not match]
            )
        )
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                [token.id for token in tokenize(_to_byte_level(text))]
                if match
                else next(fallback).ids
            )
            for text, match in zip(texts, plain_matches)
        ]

    def _encode(self, texts: list[str]) -> list:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)


class SentencePieceVocabulary:
    """A ``sentencepiece`` model that encodes without BOS or EOS tokens."""

    def __init__(self, path: Path):
        self._processor = SentencePieceProcessor(model_file=str(path))

    def spellings(self) -> list[str]:
        """Return the decoded text of every token."""
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        return [piece.replace("▁", " ") for piece in pieces]

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.ids(texts)]

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)


Vocabulary = JsonVocabulary | SentencePieceVocabulary


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a ``.json`` or ``.model`` file from ``directory``, by default ``$TOKENIZER_DIR``.

    The vocabulary is serialized with the job, so executors do not need the file.
    """
    path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), filename)
    loaders = {".json": JsonVocabulary, ".model": SentencePieceVocabulary}
    if path.suffix not in loaders:
        raise ValueError(f"{path} is neither a .json nor a .model vocabulary")
    if not path.is_file():
        raise FileNotFoundError(f"no vocabulary at {path}; is TOKENIZER_DIR set?")
    return loaders[path.suffix](path)


def _to_byte_level(text: str) -> str:
    return text.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
