"""Encode texts with the tokenizers library, tokenizing each distinct word only once."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tagloom.llm.kernels.arrays import (
    list_parts,
    build_list_array,
    lengths_to_offsets,
    string_parts,
)
from tagloom.llm.kernels.words import SPACE, WordCache, split_at

_WORDS_PER_CALL = 256
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PROBE_TEXT = (
    "It's  one of the, e.g. a.com.\nOr 12 3\n \n texts ,\xa0 \u0301é ΟΔΟΣ 東京 .\t "
)


def _between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


class TokenEncoder:
    """A caching encoder built from the contents of a tokenizer JSON file.

    Most tokenizers start a new token at a space before a visible character, at a comma or period
    after a letter, and at a letter after a single newline. Texts are split at these boundaries and
    each part's ids are cached. Splitting is disabled if it changes the ids of a probe text, and
    texts containing an added token are never split. As in the library, special token strings
    encode to their special ids, unless ``specials_as_text`` is set to treat them as plain text.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False) -> None:
        self._definition = tokenizer_json
        self._plain_specials = specials_as_text
        self._memo = WordCache(pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids, with ``eos_id`` after each text, and per-text offsets."""
        if self._keeps_words_apart:
            words, word_offsets = self._cut(texts)
        else:
            words = texts.cast(pa.string())
            word_offsets = np.arange(len(texts) + 1)
        ids, id_offsets = list_parts(self._memo.apply(self._encode_each, words))
        offsets = id_offsets[word_offsets]
        ids_with_eos = np.insert(ids.to_numpy(), offsets[1:], eos_id).astype(
            "<u4", copy=False
        )
        return ids_with_eos, offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._plain_specials
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _keeps_words_apart(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        split_ids = self._encode_each(self._cut(probe)[0])
        return split_ids.flatten().equals(self._encode_each(probe).flatten())

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = string_parts(texts)
        split_mask = data == SPACE
        split_mask[:-1] &= data[1:] > SPACE
        for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
            split_mask[:-1] &= data[1:] != lead_byte
        split_mask[offsets[offsets > 0] - 1] = False
        is_letter = _between(data, "a", "z") | _between(data, "A", "Z")
        split_mask[1:] |= is_letter[:-1] & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        split_mask[2:] |= (
            _between(data[:-2], "!", "~") & (data[1:-1] == ord("\n")) & is_letter[2:]
        )
        if added_tokens := self._tokenizer.get_added_tokens_decoder().values():
            pattern = "|".join(rf"\Q{token.content}\E" for token in added_tokens)
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                split_mask[offsets[row] : offsets[row + 1]] = False
        return split_at(data, offsets, split_mask)

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        words = words.to_numpy(zero_copy_only=False).tolist()
        ids = []
        lengths = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return build_list_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )
