"""Language identification with hyperdimensional profiles.

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by binding
(multiplying) its letter vectors, each rotated by its position. A text or language is encoded by
bundling (summing) its trigram vectors, and each text is assigned the language whose prototype has
the highest cosine similarity (Joshi, Halseth and Kanerva, "Language geometry using random
indexing", 2016).

Matching is case-insensitive, and non-letter characters are word separators. Trigrams are weighted
by the square root of their count, so stop words and repeated phrases do not dominate a profile.
Weights are integers, which makes sums exact and results independent of the partitioning.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from edgemeter.llm.batches import (
    offsets,
    iter_and_release_memory,
    iter_slices,
    text_udf,
    to_utf8_bytes,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
_CODE_BITS = 21
_CHARS_PER_CHUNK = 1 << 19
_GRAMS_PER_CHUNK = 256


@dataclass(frozen=True)
class LanguageProfiles:
    """One L2-normalized prototype vector per learned language."""

    languages: list[str]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Two standard deviations of the cosine similarity between unrelated vectors."""
        return 2 / self.prototypes.shape[1] ** 0.5


def learn_profiles(docs: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Build one prototype per language from the full ``text`` of rows with a non-null ``lang``.

    Trigram counts are pre-aggregated and the trigram is part of the shuffle key, so a dominant
    language does not cause skew. Duplicate rows count each time. Languages whose texts contain no
    letters are skipped.
    """
    if dimensions <= 0 or dimensions % 8:
        raise ValueError("dimensions must be a positive multiple of 8")

    def bundle_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            weights = _trigram_weights(batch["count"].to_numpy()[None, :], np.float64)
            bundle = _bundle(batch["gram"].to_numpy(), weights, dimensions)
            yield pa.record_batch({"lang": [language], "bundle": list(bundle)})

    profile_rows = (
        docs.select(col("lang").cast("string"), col("text").cast("string"))
        .dropna()
        .mapInArrow(_count_trigrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(bundle_languages, "lang string, bundle array<double>")
        .select("lang", posexplode("bundle").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("place", "value")))["value"].alias("bundle")
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it the right column?"
        )
    bundles = np.array([row.bundle for row in profile_rows]).reshape(-1, dimensions)
    return LanguageProfiles([row.lang for row in profile_rows], _l2_normalize(bundles))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and its cosine ``score`` (0 to 1), using only ``text`` and no shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``profiles``
    is empty. Ties are broken by language name, ascending. Other columns pass through, and existing
    columns with an output column's name are overwritten.
    """
    prediction = _predict_language(col("text"), profiles)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_identified(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float | None = None
) -> DataFrame:
    """Keep rows whose language is identified with at least ``min_score`` (default: chance)."""
    prediction = _predict_language(col("text"), profiles)
    threshold = profiles.chance_score if min_score is None else min_score
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= threshold)
    )


def _predict_language(text: Column, profiles: LanguageProfiles) -> Column:
    labels = np.array([*profiles.languages, UNDETERMINED], dtype=object)
    prototypes = profiles.prototypes

    @text_udf("lang_pred string, score double", max_bytes=500_000, max_rows=128)
    def predict(texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if len(prototypes):
            vectors = _text_vectors(texts, prototypes.shape[1])
            similarities = (_l2_normalize(vectors) @ prototypes.T).round(9)
            label_indices = np.where(
                vectors.any(axis=1), similarities.argmax(axis=1), -1
            )
            scores = similarities.max(axis=1).clip(0, 1)
        fields = [pa.array(labels[label_indices], pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    return predict(text.cast("string"))


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in iter_and_release_memory(batches):
        for language in batch["lang"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        chunks = (
            _extract_trigrams(batch["text"][row_slice])
            for row_slice in iter_slices(batch["text"], 1 << 22)
        )
        for trigrams, _ in chain.from_iterable(chunks):
            unique_trigrams, counts = pc.value_counts(trigrams).flatten()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(unique_trigrams)),
                    "gram": unique_trigrams,
                    "count": counts,
                }
            )


def _extract_trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield integer-encoded trigrams and the number of trigrams per text.

    Each trigram packs a letter and its two neighbours, with 0 marking a word boundary. Texts are
    processed in chunks of bounded size, regardless of the length of any single text.
    """
    padded = [f" {text.decode(errors='replace')} " for text in to_utf8_bytes(texts)]
    joined = "".join(padded)
    text_offsets = offsets([len(text) for text in padded])
    for start in range(0, len(joined), _CHARS_PER_CHUNK):
        chunk = joined[start : start + _CHARS_PER_CHUNK + 2]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(np.int64)
        lowercase_lookup = np.bincount(code_points)
        for code in np.flatnonzero(lowercase_lookup):
            lowercase_lookup[code] = (
                ord(chr(code).lower()[0]) if chr(code).isalpha() else 0
            )
        letters = lowercase_lookup[code_points]
        trigrams = (
            letters[:-2] | letters[1:-1] << _CODE_BITS | letters[2:] << 2 * _CODE_BITS
        )
        positions = np.flatnonzero(letters[1:-1] != 0)
        yield trigrams[positions], np.diff(
            np.searchsorted(positions, text_offsets - start)
        )


def _text_vectors(texts: pa.Array, dimensions: int) -> np.ndarray:
    vocabulary = np.empty(0, np.int64)
    counts = np.empty((len(texts), 0), np.int64)
    for trigrams, trigrams_per_text in _extract_trigrams(texts):
        encoded = pc.dictionary_encode(np.concatenate([vocabulary, trigrams]))
        shape = len(texts), len(encoded.dictionary)
        flat_indices = np.repeat(np.arange(shape[0]) * shape[1], trigrams_per_text)
        flat_indices += encoded.indices.to_numpy()[len(vocabulary) :]
        merged_counts = np.bincount(
            flat_indices, minlength=shape[0] * shape[1]
        ).reshape(shape)
        merged_counts[:, : len(vocabulary)] += counts
        vocabulary = encoded.dictionary.to_numpy()
        counts = merged_counts
    return _bundle(vocabulary, _trigram_weights(counts, np.float32), dimensions)


def _trigram_weights(counts: np.ndarray, dtype: type) -> np.ndarray:
    return np.rint(4 * np.sqrt(counts.astype(dtype)))


def _bundle(trigrams: np.ndarray, weights: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute a weighted sum of the trigram vectors for each row of ``weights``.

    Vectors are bit-packed, with a set bit representing -1, so binding is an XOR.
    """
    letters = trigrams[:, None] >> _CODE_BITS * np.arange(3) & (1 << _CODE_BITS) - 1
    alphabet, letter_indices = np.unique(letters, return_inverse=True)
    letter_indices = letter_indices.reshape(letters.shape)
    digests = b"".join(
        hashlib.shake_128(b"%d" % code).digest(dimensions // 8) for code in alphabet
    )
    vectors = np.frombuffer(digests, np.uint8).reshape(-1, dimensions // 8)
    first, second, third = (np.roll(vectors, position, axis=1) for position in range(3))

    negative_sums = np.zeros((len(weights), dimensions), weights.dtype)
    for start in range(0, len(trigrams), _GRAMS_PER_CHUNK):
        chunk = slice(start, start + _GRAMS_PER_CHUNK)
        a, b, c = letter_indices[chunk].T
        trigram_bits = np.unpackbits(first[a] ^ second[b] ^ third[c], axis=1)
        negative_sums += weights[:, chunk] @ trigram_bits.astype(weights.dtype)
    return weights.sum(axis=1, keepdims=True, dtype=np.float64) - 2 * negative_sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
