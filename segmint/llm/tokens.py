"""Token ids of whole texts, through the ``tokenizers`` library.

Both supported kinds of vocabulary split a text into words before merging, and
always between a visible character and the white space after it, and between a
letter or digit and a punctuation mark after it. Texts are cut at such places, each
distinct part is encoded once per worker and looked up afterwards, which gives
the ids of the whole text at a fraction of the work. Added tokens, such as
``<|endoftext|>``, are found before words are: a text that holds one is not cut.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Marks the cuts; a text that holds it is encoded in one go.
_CUT = "\x00"
_SPACE = r"\s\p{Z}\x0B\x1C-\x1F\x{85}"
# ASCII punctuation but for the apostrophe, after a digit or a Latin letter. Not after İ, whose small form
# ends in a combining dot that stays with the mark.
_MARK_AFTER_LETTER = r"([0-9A-Za-zÀ-ÖØ-öø-įı-ɏ])([!-&(-/:-@\[-`{-~])"

# A worker forgets its words when it holds this many words or token ids.
MAX_WORDS = 400_000
MAX_IDS = 8_000_000
# Texts are encoded in slices of about this many bytes, however long the batch.
SLICE_BYTES = 6_000_000


def split_words(texts: pa.Array, uncut: str = r"\x00") -> pa.Array:
    """The parts of each text (none may be null) that can be encoded on their own, in order.

    Texts that match the regular expression ``uncut`` stay whole; it must match ``_CUT``.
    """
    if pc.any(pc.match_substring_regex(texts, f"[{_SPACE}] ")).as_py():
        cut = pc.replace_substring_regex(texts, f"([^{_SPACE}]) ", rf"\1{_CUT} ")
    else:
        cut = pc.replace_substring(texts, " ", f"{_CUT} ")
    words = pc.split_pattern(pc.replace_substring_regex(cut, _MARK_AFTER_LETTER, rf"\1{_CUT}\2"), _CUT)
    stays_whole = pc.match_substring_regex(texts, uncut)
    if pc.any(stays_whole).as_py():
        whole = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32)), texts)
        words = pc.if_else(stays_whole, whole, words)
    return words


class WordEncoder:
    """Encodes texts word by word with one tokenizer; ``end_id`` closes each text."""

    def __init__(self, path: str, end_id: int):
        # Each task has one core; the library would start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        added = [re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        # Some added tokens are looked for in normalized text, so case is left open.
        self._uncut = "(?i)" + "|".join([r"\x00", *added])
        self._end_id = end_id
        self._reset()

    def _reset(self) -> None:
        self._words = _Numbered()
        self._words[None] = 0
        self._ids = np.array([self._end_id], dtype=np.uint32)
        self._starts = np.array([0], dtype=np.int64)
        self._lengths = np.array([1], dtype=np.int64)

    def _learn(self) -> None:
        new = self._words.new
        if not new:
            return
        flat, counts = array("I"), []
        for encoding in self._tokenizer.encode_batch_fast(new, add_special_tokens=False):
            ids = encoding.ids
            flat.fromlist(ids)
            counts.append(len(ids))
        new.clear()
        lengths = np.array(counts, dtype=np.int64)
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, np.array(flat, dtype=np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and how many belong to each (the end id included)."""
        if not len(texts):
            return self._ids[:0], self._lengths[:0]
        if len(self._words) > MAX_WORDS or len(self._ids) > MAX_IDS:
            self._reset()
        words = split_words(pc.fill_null(texts, ""), self._uncut)
        counts = pc.list_value_length(words).to_numpy()
        distinct = words.flatten().dictionary_encode()
        known = np.fromiter(map(self._words.__getitem__, distinct.dictionary.to_pylist()), np.int64, len(distinct.dictionary))
        self._learn()
        # Word 0, the end id, closes each text.
        numbers = np.insert(known[distinct.indices.to_numpy()], np.cumsum(counts), 0)
        lengths = self._lengths[numbers]
        ends = np.cumsum(lengths)
        ids = self._ids[np.repeat(self._starts[numbers] - (ends - lengths), lengths) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.cumsum(counts + 1) - 1], prepend=0)


class _Numbered(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


_encoder = cache(WordEncoder)


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``size`` bytes of ``column`` each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    slot = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)


def encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the text, by ``ids``: little-endian unsigned 32-bit integers."""
    encoder = _encoder(tokenizer_path, end_id)
    for batch in batches:
        names = batch.schema.names
        for part in text_slices(batch, names[-1]):
            ids, lengths = encoder.encode(part.column(names[-1]))
            offsets = np.concatenate([[0], np.cumsum(lengths)]) * 4
            column = pa.Array.from_buffers(
                pa.binary(), part.num_rows,
                [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))],
            )
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], column], [*names[:-1], "ids"])


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids``: the token ids of the whole text, closed by ``end_id``.

    ``ids`` is binary: little-endian unsigned 32-bit integers. A null or empty
    text has the end id alone.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: encode_batches(batches, tokenizer_path, end_id), "doc_id long, ids binary"
    )
