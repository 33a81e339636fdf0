"""Adapters for tokenizers whose token counts are additive over the words of a text.

A *pre-token* starts at every space that follows a non-whitespace character. A tokenizer is
supported only if encoding a whole text is equivalent to encoding its pre-tokens independently.
"""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_LIGATURE = "\N{LATIN SMALL LIGATURE FI}"

# In UTF-8, every non-ASCII whitespace character starts with one of these lead bytes.
_UTF8_TWO_BYTE_LEAD = 0xC2
_UTF8_THREE_BYTE_LEADS = (0xE1, 0xE2, 0xE3)


class SentencePieceVocabulary:
    """Adapter for a SentencePiece model with no normalization and no pieces that span words."""

    def __init__(self, content: bytes):
        self._tokenizer = SentencePieceProcessor(model_proto=content)
        # Most models prepend a space (the dummy prefix), so pre-tokens are passed in without it.
        self._prefix = " " * self._tokenizer.normalize("a").startswith(_SPACE_MARKER)

    def check(self) -> None:
        probe = f"A  {_LIGATURE}\tb\n"
        if not self._tokenizer.normalize(probe).endswith(
            probe.replace(" ", _SPACE_MARKER)
        ):
            raise ValueError(
                "The model normalises text, so its pre-tokens cannot be counted apart"
            )
        pieces = self._tokenizer.id_to_piece(
            list(range(self._tokenizer.get_piece_size()))
        )
        if any(
            re.search(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}", piece) for piece in pieces
        ):
            raise ValueError("The model has pieces that span words")

    def prepared(self, texts: pa.Array) -> pa.Array:
        """Add the model's dummy prefix to non-empty texts and replace space markers with spaces."""
        prefixed = pc.binary_join_element_wise(self._prefix, texts, "")
        return pc.replace_substring(
            pc.if_else(pc.equal(texts, ""), "", prefixed), _SPACE_MARKER, " "
        )

    def may_end_space(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of bytes that may end a character the tokenizer treats as whitespace."""
        return data == ord(" ")

    def lengths(self, pre_tokens: list[str]) -> list[int]:
        unprefixed = [pre_token[len(self._prefix) :] for pre_token in pre_tokens]
        return [
            len(ids) or 1 for ids in self._tokenizer.encode(unprefixed, num_threads=1)
        ]


class JsonVocabulary:
    """Adapter for a ``tokenizers`` JSON tokenizer that splits text into words before encoding."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def check(self) -> None:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.rstrip or " " in token.content.lstrip(" ") for token in added_tokens
        ):
            raise ValueError("The tokenizer has added tokens that span words")
        words = ["a", "Σ", "7", ".", "'s", _LIGATURE, "\N{COMBINING ACUTE ACCENT}"]
        for left, sep, right in product(words, [" ", "   ", " \n"], [*words, ""]):
            if self._split(left + sep + right) != self._split(left) + self._split(
                sep + right
            ):
                raise ValueError("The tokenizer has tokens that may span words")

    def prepared(self, texts: pa.Array) -> pa.Array:
        return texts

    def may_end_space(self, data: np.ndarray) -> np.ndarray:
        mask = data <= ord(" ")
        mask[1:] |= data[:-1] == _UTF8_TWO_BYTE_LEAD
        mask[2:] |= np.isin(data[:-2], _UTF8_THREE_BYTE_LEADS)
        return mask

    def lengths(self, pre_tokens: list[str]) -> list[int]:
        return [
            len(self._tokenizer.encode(pre_token, add_special_tokens=False))
            for pre_token in pre_tokens
        ]

    def _split(self, text: str) -> list[str]:
        """Normalize and pre-tokenize the text into the parts that are encoded independently."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [normalized]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]
        )


Vocabulary = SentencePieceVocabulary | JsonVocabulary


def load_vocabulary(content: bytes) -> Vocabulary:
    """Load a vocabulary from the contents of a ``.json`` or ``.model`` file."""
    return (
        JsonVocabulary if re.match(rb'\s*\{\s*"', content) else SentencePieceVocabulary
    )(content)
