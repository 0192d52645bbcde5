"""Turning texts into token ids inside tasks."""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from haulbook.llm.batches import to_numpy_views

# Once a worker's words and their ids take more than this, it forgets the later and therefore rarer half.
WORD_MEMORY_BYTES = 24 << 20
_IDS = pa.list_(pa.uint32())
_LATIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PUNCTUATION = '[!"#$%&)*,.:;?]'


class TextEncoder:
    """Encodes whole texts with a tokenizer, without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4") for encoding in encodings]


class WordEncoder(TextEncoder):
    """Gives the same ids several times faster by encoding each word only once.

    The tokenizer must lower-case, drop white space, and separate letters from the punctuation that follows them.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._memory = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _IDS)}
        )

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return to_numpy_views(
            _encode_by_parts(pa.array(texts, pa.string()), self._ids_of_spellings)
        )

    def _ids_of_spellings(self, words: pa.StringArray) -> pa.ListArray:
        """A plain word is the same word with or without capitals and closing punctuation."""
        is_plain = pc.match_substring_regex(words, f"^{_LATIN_LETTER}+{_PUNCTUATION}*$")
        apart = pc.replace_substring_regex(
            pc.ascii_lower(words), f"{_PUNCTUATION}+$", r" \0"
        )
        return _encode_by_parts(
            pc.if_else(is_plain, apart, words), self._remembered_ids
        )

    def _remembered_ids(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each of some distinct words, of which the new ones are encoded and remembered."""
        if self._memory.nbytes > WORD_MEMORY_BYTES:
            self._memory = self._memory[: len(self._memory) // 2]
        # The many known words are looked up among the few given ones, which keeps the hash table small.
        found = pc.index_in(self._memory["word"], words)
        known = found.drop_null().to_numpy()
        new = np.delete(np.arange(len(words)), known)
        learnt = pa.table(
            {"word": words.take(new), "ids": self._encode_words(words.take(new))}
        )
        ids = pa.concat_arrays(
            [
                *self._memory["ids"].filter(found.is_valid()).chunks,
                *learnt["ids"].chunks,
            ]
        )
        if len(new):
            self._memory = pa.concat_tables([self._memory, learnt])
        return ids.take(np.argsort(np.concatenate([known, new])))

    def _encode_words(self, words: pa.StringArray, at_once: int = 256) -> pa.ListArray:
        lists = [pa.array([], _IDS)]
        for start in range(0, len(words), at_once):
            some = (
                words[start : start + at_once].to_numpy(zero_copy_only=False).tolist()
            )
            encoding = self._tokenizer.encode(
                some, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(
                encoding.word_ids, np.arange(len(some) + 1)
            ).astype(np.int32)
            lists.append(
                pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))
            )
        return pa.concat_arrays(lists)


def _encode_by_parts(
    strings: pa.StringArray, ids_of: Callable[[pa.StringArray], pa.ListArray]
) -> pa.ListArray:
    """Split the strings at white space and join the ids of their parts, asking once for each distinct part."""
    split = pc.ascii_split_whitespace(strings)
    numbered = split.values.dictionary_encode()
    by_part = ids_of(numbered.dictionary).take(numbered.indices)
    return pa.ListArray.from_arrays(by_part.offsets.take(split.offsets), by_part.values)


@lru_cache(maxsize=1)
def encoder_for(definition: str, by_word: bool) -> TextEncoder:
    """The encoder of a tokenizer's JSON definition, which a worker keeps from task to task."""
    return (WordEncoder if by_word else TextEncoder)(Tokenizer.from_str(definition))
