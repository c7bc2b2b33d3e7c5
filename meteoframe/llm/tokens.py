"""Token ids of whole texts, for use inside Spark tasks.

No pre-token of a tokenizer with white-space splitting spans a blank, so the ids of a text are the ids
of its blank-separated words in order. Arrow splits the texts, numbers their different words and puts the ids of these in
place of the words. Most words are letters with punctuation marks behind them. Such runs repeat, so each Python worker
keeps the ids of those it has seen and hands only new ones to the ``tokenizers`` library.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A worker sets its cache of runs aside beyond so many and takes back what still occurs (about 200 MB in all).
CACHED_RUNS = 300_000
#: Bytes of the texts whose words are held at once; a longer text is held alone.
BYTES_AT_ONCE = 8 << 20
LONGEST_CACHED_RUN = 64
END_OF_TEXT = "<|endoftext|>"
WORD_TOKENIZER = "word_bpe_49k.json"
#: Letters that lower-casing and composition treat one by one, and marks that never join a letter.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
BOTH_CASES = LETTERS + LETTERS.upper().replace("SS", "")
MARKS = "!#$%&*.,:;?"
PLAIN_WORD = f"^[{BOTH_CASES}]+[{MARKS}]*$"


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids, equal to encoding each text in one call."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._separator = self._tokenizer.token_to_id(END_OF_TEXT)
        self._model = self._tokenizer.model
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._id_bytes = [i.to_bytes(4, "little") for i in range(self.vocabulary_size)]
        self._ids: dict[str, bytes] = {}
        self._old_ids: dict[str, bytes] = {}
        # What the byte-level step makes of each letter, and whether it leaves a run of letters whole.
        split = lambda text: self._tokenizer.pre_tokenizer.pre_tokenize_str(self._tokenizer.normalizer.normalize_str(text))
        self._bytes = {ord(c): split(c)[0][0] for c in LETTERS}
        self._runs_stay_whole = [run for run, _ in split(BOTH_CASES[len(LETTERS) :] + "ß" + MARKS)] == [
            (BOTH_CASES[len(LETTERS) :].lower() + "ß").translate(self._bytes), MARKS,
        ]

    def encode(self, texts: pa.Array | Iterable[str | None]) -> list[bytes]:
        """The ids of each text, without special tokens at its ends; null is encoded as the empty text."""
        if not isinstance(texts, pa.Array):
            texts = pa.array([(text or "").encode("utf-8", "replace") for text in texts], pa.large_binary())
        texts, found, at = texts.cast(pa.large_string()).fill_null(""), [], 0
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        while at < len(texts):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, side="right")))
            found += self._encode_block(texts[at:end])
            at = end
        return found

    def _encode_block(self, texts: pa.LargeStringArray) -> list[bytes]:
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        _, ends, data = ids.buffers()
        words_before = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))
        bounds = np.frombuffer(ends, np.int64)[words_before].tolist()
        data = memoryview(data or b"")
        return [data[start:end].tobytes() for start, end in zip(bounds, bounds[1:])]

    def _word_ids(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """The ids of each word: of its letters and of the marks behind them, or of the whole word if it has another form."""
        plain = pc.and_(pc.match_substring_regex(words, PLAIN_WORD), self._runs_stay_whole)
        others, plain_words = pc.if_else(plain, "", words), pc.if_else(plain, words, "")
        letters = pc.utf8_lower(pc.utf8_rtrim(plain_words, MARKS))
        parts = [
            self._cached(letters, self._encode_runs),
            self._cached(pc.utf8_ltrim(plain_words, BOTH_CASES), self._encode_runs),
            self._cached(others, self._encode_words),
        ]
        return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()))

    def _cached(self, runs: pa.LargeStringArray, encode: Callable[[list[str]], list[bytes]]) -> pa.LargeBinaryArray:
        """The ids of each run, from the cache or by ``encode``."""
        numbered = runs.dictionary_encode()
        different = numbered.dictionary.to_pylist()
        if len(self._ids) > CACHED_RUNS:
            self._old_ids, self._ids = self._ids, {}
        ids = [*map(self._ids.get, different)]
        missing = [i for i, found in enumerate(ids) if found is None]
        for i in missing:
            ids[i] = self._old_ids.get(different[i])
        new = [i for i in missing if ids[i] is None]
        for i, found in zip(new, encode([different[i] for i in new])):
            ids[i] = found
        self._ids.update((different[i], ids[i]) for i in missing if len(different[i]) <= LONGEST_CACHED_RUN)
        return pa.array(ids, pa.large_binary()).take(numbered.indices)

    def _encode_runs(self, runs: list[str]) -> list[bytes]:
        """Ids of pre-tokens in lower case; the model's merges are all that is left to apply."""
        tokenize, id_bytes, letters = self._model.tokenize, self._id_bytes, self._bytes
        return [b"".join([id_bytes[token.id] for token in tokenize(run.translate(letters))]) for run in runs]

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        """One call for all words, with a special token between them; words that hold one are encoded alone."""
        if not texts:
            return []
        alone = {i for i, t in enumerate(texts) if "<|" in t}
        joined = END_OF_TEXT.join("" if i in alone else t for i, t in enumerate(texts))
        ids = np.array(self._tokenizer.encode(joined, add_special_tokens=False).ids, dtype="<u4")
        ends = np.append(np.flatnonzero(ids == self._separator), len(ids))
        data, starts = ids.tobytes(), np.append(0, ends[:-1] + 1)
        found = [data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
        for i in alone:
            found[i] = np.array(self._tokenizer.encode(texts[i], add_special_tokens=False).ids, dtype="<u4").tobytes()
        return found


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for one vocabulary file."""
    return WordEncoder(path)
