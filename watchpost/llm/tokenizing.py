"""Task-local batch tokenization, using a tokenizer or its serialized definition."""

import os
from collections.abc import Iterator, Sequence
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

_WORDS_PER_CALL = 256
_SEPARATOR = "~"
# Covers cases where tokenizers commonly differ: whitespace, case, contractions and punctuation.
_PROBE_TEXT = " It's  a test, isn't it?\n\nYES!! (Größe: 12.5%)\tend.of;line e.g. a*b x#y Q&A US$ "


def _pretokenize(texts: pa.Array) -> pa.ListArray:
    """Split on whitespace, and between a letter and the punctuation that follows it."""
    spaced = pc.replace_substring_regex(texts, "([A-Za-z])([.,;:!?#$%&*])", r"\1 \2")
    return pc.ascii_split_whitespace(spaced)


class BatchTokenizer:
    """Encodes whole texts, without special tokens, truncation or padding.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes a word the same way in
    any context. Each distinct word in a batch is then encoded only once, which is several times
    faster. If preprocessing only lowercases ASCII-alphabetic words, those are passed directly to
    the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer | str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = (
            Tokenizer.from_str(tokenizer) if isinstance(tokenizer, str) else tokenizer
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary = self._tokenizer.get_vocab_size()
        per_word_ids = [
            id_
            for word in _pretokenize([_PROBE_TEXT])[0].as_py()
            for id_ in self._ids(word)
        ]
        has_word_suffix = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        self._separator = self._ids(_SEPARATOR)
        self._by_word = (
            has_word_suffix
            and len(self._separator) == 1
            and per_word_ids == self._ids(_PROBE_TEXT)
        )
        self._for_letters = self._bare_model() if self._by_word else None

    def encode(
        self, chunks: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text token counts for each chunk of a batch."""
        if not self._by_word:
            for texts in chunks:
                ids = self._one_by_one(texts.to_pylist())
                yield ids.values.to_numpy(), np.diff(ids.offsets)
            return
        words = [_pretokenize(texts) for texts in chunks]
        chunk_offsets = [chunk.offsets.to_numpy().copy() for chunk in words]
        words = pa.chunked_array([chunk.values for chunk in words]).dictionary_encode()
        ids_by_word = self._spell(words.chunk(0).dictionary)
        for encoded_words, texts in zip(words.chunks, chunk_offsets, strict=True):
            ids = ids_by_word.take(encoded_words.indices)
            yield ids.values.to_numpy(), np.diff(ids.offsets.to_numpy()[texts])

    def _bare_model(self) -> Tokenizer | None:
        """Return a model-only tokenizer if preprocessing just lowercases alphabetic words."""
        tokenizer = self._tokenizer
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if (
            tokenizer.normalizer is None
            or tokenizer.pre_tokenizer is None
            or any(map(str.isalpha, added_tokens))
        ):
            return None
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(ascii_letters)
        )
        model_only = Tokenizer(tokenizer.model)
        model_only.pre_tokenizer = CharDelimiterSplit(" ")
        only_lowercases = [piece for piece, _ in pieces] == [ascii_letters.lower()]
        return (
            model_only
            if only_lowercases and self._ids(_SEPARATOR, model_only) == self._separator
            else None
        )

    def _spell(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct word in a batch."""
        if self._for_letters is None:
            return pa.concat_arrays(self._in_calls(words))
        is_alpha = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
        lowercased = pc.ascii_lower(words.filter(is_alpha)).dictionary_encode()
        id_chunks = self._in_calls(lowercased.dictionary, self._for_letters)
        id_chunks += self._in_calls(words.filter(~is_alpha))
        indices = len(lowercased.dictionary) + np.cumsum(~is_alpha) - 1
        indices[is_alpha] = lowercased.indices.to_numpy()
        return pa.concat_arrays(id_chunks).take(indices)

    def _in_calls(
        self, words: pa.Array, tokenizer: Tokenizer | None = None
    ) -> list[pa.ListArray]:
        return [
            self._together(words.slice(start, _WORDS_PER_CALL).to_pylist(), tokenizer)
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]

    def _ids(self, text: str, tokenizer: Tokenizer | None = None) -> list[int]:
        tokenizer = tokenizer or self._tokenizer
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _one_by_one(self, texts: list[str]) -> pa.ListArray:
        return pa.array([self._ids(text) for text in texts], pa.list_(pa.int32()))

    def _together(self, words: list[str], tokenizer: Tokenizer | None) -> pa.ListArray:
        """Encode all words in one tokenizer call, or individually if any contains the separator."""
        ids = np.array(
            self._ids(f" {_SEPARATOR} ".join([*words, ""]), tokenizer), np.int32
        )
        separator_indices = np.flatnonzero(ids == self._separator[0])
        if len(separator_indices) != len(words):
            return self._one_by_one(words)
        offsets = np.append(
            0, separator_indices - np.arange(len(separator_indices))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))
