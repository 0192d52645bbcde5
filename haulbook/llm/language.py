"""Language identification by cross-parsing entropy.

A text is greedily parsed into the longest phrases that occur in a language's reference text. The phrase count times
the log of the reference length estimates the text's encoding cost in bits for that language (Ziv and Merhav, 1993),
and the lowest-cost language is predicted. Longest matches are found with a suffix automaton of each reference.

References are built from a bounded sample. Prediction is a single pass over the full texts and needs no shuffle.
"""

import math
import sys
import unicodedata
import zlib
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.batches import iter_texts, batch_by_size, prepare_workers
from haulbook.llm.corpus import with_derived_columns
from haulbook.llm.training import SampleLimit, sample_texts

UNDETERMINED = "und"
DEFAULT_SAMPLE = SampleLimit(rows=500, text_bytes=1 << 20)
REFERENCE_BYTES = 48 << 10
# Words per reference excerpt. Excerpts are drawn from across the sample so that no single text dominates.
EXCERPT_WORDS = 8
# Texts are parsed in blocks of this size, vectorized over thousands of blocks. Phrases never cross block boundaries.
BLOCK_BYTES = 256
_BLOCKS_PER_BATCH = 8192
_PADDING, _UNSEEN = 0, 1


@dataclass(frozen=True)
class PhraseAutomaton:
    """A suffix automaton in which a missing transition starts a new phrase.

    Attributes:
        symbols: Maps each byte value to its column in the transition table.
        transitions: The flattened transition table. Each entry is twice the offset of the next state's row, plus one
            if a new phrase starts. The first row is the state between phrases.
        phrase_bits: Encoding cost of one phrase, in bits.
    """

    symbols: np.ndarray
    transitions: np.ndarray
    phrase_bits: float

    @classmethod
    def of(cls, reference: bytes) -> "PhraseAutomaton":
        symbols = np.full(256, _UNSEEN, np.uint8)
        alphabet = sorted(set(reference))
        symbols[_PADDING], symbols[alphabet] = _PADDING, range(2, len(alphabet) + 2)
        states = _build_suffix_automaton(symbols[list(reference)].tolist())
        width = len(alphabet) + 2
        table = np.zeros((len(states) + 1, width), np.int32)
        for state, transitions in enumerate(states, start=1):
            for symbol, target in transitions.items():
                table[state, symbol] = 2 * width * (target + 1)
        table = np.where(table > 0, table, table[1] + 1)
        table[:, _PADDING] = 0
        return cls(symbols, table.ravel(), math.log2(max(len(reference), 256)))

    def count_phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a zero-padded byte matrix."""
        entries, counts = np.zeros((2, blocks.shape[1]), np.int32)
        for row in blocks:
            entries = self.transitions.take((entries >> 1) + self.symbols.take(row))
            counts += entries & 1
        return counts


def fit_languages(
    docs: DataFrame,
    label: str = "lang",
    sample: SampleLimit = DEFAULT_SAMPLE,
    reference_bytes: int = REFERENCE_BYTES,
) -> dict[str, PhraseAutomaton]:
    """Build one automaton per language from up to ``reference_bytes`` of text, drawn from at most ``sample``.

    Null labels and texts without letters are ignored. An automaton uses at most eight bytes per reference byte per
    distinct byte value, or about 10 MB with the defaults.
    """
    samples = sample_texts(docs, label, sample)
    references = {
        lang: _build_reference_text(sampled.texts, reference_bytes)
        for lang, sampled in samples.items()
    }
    return {
        lang: PhraseAutomaton.of(reference)
        for lang, reference in references.items()
        if reference
    }


def identify_languages(
    docs: DataFrame, automata: dict[str, PhraseAutomaton]
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score``, assuming each extra phrase halves a language's odds.

    Null texts and texts without letters get ``und`` with a score of zero, as do all texts if ``automata`` is empty.
    Ties are broken by language sort order, and identical texts get identical results. Existing columns with these
    two names are overwritten.
    """
    prepare_workers(docs.sparkSession)
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(automata.items()))
    )

    @F.arrow_udf("language string, score double")
    def language_udf(texts: pa.Array) -> pa.Array:
        return _predict(broadcast_automata.value, texts)

    prediction = language_udf("text")
    return with_derived_columns(
        docs,
        prediction,
        lambda pred: {"lang_pred": pred["language"], "lang_score": pred["score"]},
    )


def _build_reference_text(texts: tuple[str, ...], max_bytes: int) -> bytes:
    words = _normalize_text(" ".join(texts)).split()
    excerpts = {
        b" ".join(words[start : start + EXCERPT_WORDS])
        for start in range(0, len(words), EXCERPT_WORDS)
    }
    return b"".join(
        b" " + excerpt for excerpt in sorted(sorted(excerpts), key=zlib.crc32)
    )[:max_bytes]


def _predict(automata: dict[str, PhraseAutomaton], texts: pa.Array) -> pa.StructArray:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if automata:
        phrase_bits = np.array(
            [automaton.phrase_bits for automaton in automata.values()]
        )
        costs = _count_phrases(list(automata.values()), texts) * (
            phrase_bits / phrase_bits.mean()
        )
        has_phrases = costs.any(axis=1)
        languages[has_phrases] = np.array(list(automata), object)[
            costs.argmin(axis=1)[has_phrases]
        ]
        scores = has_phrases / np.exp2(costs.min(axis=1, keepdims=True) - costs).sum(
            axis=1
        )
    return pa.StructArray.from_arrays(
        [pa.array(languages, pa.string()), pa.array(scores)], ["language", "score"]
    )


def _count_phrases(automata: list[PhraseAutomaton], texts: pa.Array) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per language."""
    blocks = (
        (row, normalized[start : start + BLOCK_BYTES].ljust(BLOCK_BYTES, b"\0"))
        for row, normalized in enumerate(map(_normalize_text, iter_texts(texts)))
        for start in range(0, len(normalized), BLOCK_BYTES)
    )
    counts = np.zeros((len(texts), len(automata)))
    for batch in batch_by_size(blocks, lambda block: 1, _BLOCKS_PER_BATCH):
        rows, data = zip(*batch)
        block_matrix = (
            np.frombuffer(b"".join(data), np.uint8).reshape(-1, BLOCK_BYTES).T.copy()
        )
        for column, automaton in enumerate(automata):
            counts[:, column] += np.bincount(
                rows, automaton.count_phrases(block_matrix), len(texts)
            )
    return counts


def _normalize_text(text: str) -> bytes:
    """Return the lowercased words as UTF-8 with a single space around each, or empty bytes if there are no letters."""
    case_map, is_letter = _build_character_tables()
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    if not is_letter.take(code_points).any():
        return b""
    code_points = case_map.take(code_points)
    keep_mask = code_points != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    return code_points[keep_mask].tobytes().decode("utf-32-le").encode()


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two code point lookup tables: the lowercase form (a space unless a letter or mark) and a letter mask."""
    categories = np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(sys.maxunicode + 1)
        ]
    )
    case_map = np.full(len(categories), ord(" "), np.uint32)
    word_code_points = np.flatnonzero(np.isin(categories, ["L", "M"]))
    case_map[word_code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in word_code_points
    ]
    return case_map, categories == "L"


def _build_suffix_automaton(sequence: list[int]) -> list[dict[int, int]]:
    """Return the minimal suffix automaton's transitions. Paths from state 0 spell substrings (Blumer et al., 1985)."""
    transitions = [{}]
    link = [-1]
    length = [0]
    last = 0
    for symbol in sequence:
        state, last = last, len(transitions)
        transitions.append({})
        link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = link[state]
        if state < 0:
            continue
        target = link[last] = transitions[state][symbol]
        if length[target] > length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            link.append(link[target])
            length.append(length[state] + 1)
            link[target] = link[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = link[state]
    return transitions
