"""Tokenize texts into binary columns of little-endian unsigned 32-bit token ids."""

import struct
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from edgemeter.llm.batches import iter_and_release_memory, iter_slices, to_utf8_bytes

ID_TYPE = np.dtype("<u4")
_BYTES_PER_SLICE = 12 << 20

# Latin, Greek and Cyrillic letters, none of which Unicode composes with an adjacent letter.
_LETTERS = [chr(code) for code in range(0x530) if chr(code).isalpha()]
_TRAILING_PUNCTUATION = '!"#$%&)*,.:;?'


def token_ids(
    text: Column, tokenizer_file: str, eos_id: int, by_word: bool = False
) -> Column:
    """Encode a text without special tokens and append ``eos_id``. Null is treated as empty.

    The tokenizer file is read on the driver and shipped with the job. Set ``by_word`` for a
    tokenizer that drops whitespace, keeps runs of letters together and splits off punctuation. Each
    task then encodes each distinct word once, which produces the same ids several times faster.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    eos_bytes = _pack_ids([eos_id])

    @arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = (_WordEncoder if by_word else _Encoder)(tokenizer_json)
        for texts in iter_and_release_memory(batches):
            for row_slice in iter_slices(texts, _BYTES_PER_SLICE):
                yield pc.binary_join_element_wise(
                    encoder.encode_all(texts[row_slice]), eos_bytes, b""
                )

    return tokenize(text.cast("string"))


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_texts(texts: pa.Array, encode: Callable[[str], bytes]) -> pa.Array:
    return pa.array(
        [encode(text.decode(errors="replace")) for text in to_utf8_bytes(texts)],
        pa.binary(),
    )


def _encode_distinct_texts(texts: pa.Array, encode: Callable[[str], bytes]) -> pa.Array:
    dict_encoded = texts.fill_null("").dictionary_encode()
    return _encode_texts(dict_encoded.dictionary, encode).take(dict_encoded.indices)


class _Encoder:
    """Tokenizer wrapper with truncation and padding disabled."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, text: str) -> bytes:
        return _pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        return _encode_texts(texts, self.encode)


class _WordEncoder(_Encoder):
    """Encodes each distinct word once, handling its trailing punctuation separately.

    Normalization and pre-tokenization take two thirds of a tokenizer's time. Here they are
    precomputed per letter, so alphabetic words are normalized by lookup and passed directly to the
    tokenizer's model.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._model = self.tokenizer.model
        pieces_by_letter = {letter: self._pieces(f"a{letter}a") for letter in _LETTERS}
        self._spelling = {
            ord(c): pieces[0][1:-1]
            for c, pieces in pieces_by_letter.items()
            if len(pieces) == 1
        }
        letters = "".join(map(chr, self._spelling))
        self._plain_word = (
            f"^(?P<letters>[a{letters}]+)(?P<marks>[{_TRAILING_PUNCTUATION}]*)$"
        )
        validation_text = f"{letters}{_TRAILING_PUNCTUATION} One word,\nand\t another"
        if self.encode_all(pa.array([validation_text]))[0].as_py() != self.encode(
            validation_text
        ):
            raise ValueError("This tokenizer cannot be applied word by word")

    def encode_all(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten().dictionary_encode()
        letters, punctuation = pc.extract_regex(
            words.dictionary, self._plain_word
        ).flatten()
        prefix_ids = _encode_distinct_texts(letters, self._encode_letters)
        remainder_ids = _encode_distinct_texts(
            pc.coalesce(punctuation, words.dictionary), self.encode
        )
        ids = pc.binary_join_element_wise(prefix_ids, remainder_ids, b"").take(
            words.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _encode_letters(self, word: str) -> bytes:
        return _pack_ids(
            [token.id for token in self._model.tokenize(word.translate(self._spelling))]
        )

    def _pieces(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )
