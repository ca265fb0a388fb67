"""Encode batches of texts as token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gemtally.llm.arrays import (
    group_into_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from gemtally.llm.text import (
    NON_SPACE,
    WordSpans,
    byte_class,
    split_words,
    iter_text_slices,
)

MAX_CACHE_BYTES = 48 * 2**20
# The tokenizer's memory usage is about 100 times the size of its input.
_ENCODE_BYTES = 64 * 2**10

_LETTERS = np.frombuffer(byte_class(rb"[A-Za-z]"), bool)
# After the UTF-8 lead byte 0xC3, every character is a letter except the multiplication and division signs.
_IS_LATIN_LETTER_END = np.frombuffer(byte_class(rb"[^\x97\xB7]"), bool)
_PUNCTUATION = byte_class(rb'[!"#$%&()*+,./:;=?@-]')
_PROBE_TEXT = 'The cat\'s  "word", twice:\tword word.\n\n 12 3.5 e.g., été. 語 (end). a!b#c$d%e&f*g+h/i;j=k?l@m-n '


class TextEncoder:
    """Produces the same ids as running the tokenizer on whole texts, without special tokens.

    A tokenizer that discards whitespace and splits words from punctuation encodes each word independently of its
    context. A probe text checks for this behaviour. If it holds, each distinct word is encoded once and cached, which
    is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.large_binary())
        self.ids = np.empty(0, "<u4")
        self.offsets = lengths_to_offsets([])
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.is_final = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_final[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        probe = pa.array(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self.tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self.by_word = np.array_equal(
            self._encode_by_word(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text. Null texts have no tokens."""
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self.tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids_per_text = [np.array(encoding.ids, "<u4") for encoding in encodings]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.words.nbytes + self.ids.nbytes + self.offsets.nbytes > MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since the words seen first tend to be the most frequent.
            num_retained = len(self.words) // 2
            self.words, self.offsets = (
                self.words[:num_retained],
                self.offsets[: num_retained + 1],
            )
            self.ids = self.ids[: self.offsets[-1]]
        words = _split_at_punctuation(split_words(texts, NON_SPACE, fold_case=False))
        dict_array = words.to_arrow().dictionary_encode()
        cache_indices = self._places(dict_array.dictionary)
        starts = self.offsets[cache_indices]
        lengths = self.offsets[cache_indices + 1] - self.offsets[cache_indices]
        ids_per_word = to_list_array(
            lengths_to_offsets(lengths), self.ids[concat_ranges(starts, lengths)]
        ).take(dict_array.indices)
        return ids_per_word.values.to_numpy(), ids_per_word.offsets.to_numpy()[
            words.offsets
        ].astype(np.int64)

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any that are missing."""
        # Look up the cached words in the smaller input array to avoid building a large hash table.
        matches = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        self._remember(distinct_words.take(misses))
        return cache_indices

    def _remember(self, words: pa.Array) -> None:
        """Encode and cache new words. Alphabetic words are encoded first, separately, so they can use the fast path."""
        self.words, words = pa.concat_arrays([self.words, words]), words.cast(
            pa.large_string()
        )
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        encoded = [
            self._encode_words(group[word_slice].to_pylist())
            for group in (words.filter(is_alpha), words.filter(~is_alpha))
            for word_slice in iter_text_slices(group, _ENCODE_BYTES)
        ]
        if encoded:
            ids_per_word = pa.concat_arrays(encoded).take(
                np.argsort(np.argsort(~is_alpha, kind="stable"))
            )
            self.ids = np.concatenate([self.ids, ids_per_word.flatten().to_numpy()])
            self.offsets = np.concatenate(
                [self.offsets, self.offsets[-1] + ids_per_word.offsets.to_numpy()[1:]]
            )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word.

        Encoding the words as one string without offsets is twice as fast, but the result can be split back into words
        only if each has exactly one end-of-word token.
        """
        (encoding,) = self.tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        word_ends = np.flatnonzero(self.is_final[ids]) + 1
        if len(word_ends) == len(words) and "".join(words).isalpha():
            return to_list_array(np.append(0, word_ends), ids)
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return group_into_lists(
            np.array(encoding.word_ids, np.int64),
            np.array(encoding.ids, "<u4"),
            len(words),
        )


def _split_at_punctuation(words: WordSpans) -> WordSpans:
    """Split words where punctuation follows a Latin letter, which greatly reduces the number of distinct words."""
    data = np.frombuffer(words.data, np.uint8)
    punct_positions = np.flatnonzero(
        np.frombuffer(words.data.translate(_PUNCTUATION), bool)
    )
    split_points = punct_positions[
        _LETTERS[data[punct_positions - 1]]
        | (data[punct_positions - 2] == 0xC3)
        & _IS_LATIN_LETTER_END[data[punct_positions - 1]]
    ]
    word_indices = np.searchsorted(words.starts, split_points) - 1
    return words._replace(
        starts=np.insert(words.starts, word_indices + 1, split_points),
        ends=np.insert(words.ends, word_indices, split_points),
        offsets=words.offsets + np.searchsorted(word_indices, words.offsets),
    )
