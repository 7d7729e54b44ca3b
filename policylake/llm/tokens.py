"""Token ids of many texts at once, for use inside tasks."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from policylake.llm.words import to_list_array, utf8_bytes

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 6 << 20

_SEGMENTS_PER_CALL = 512
_NOWHERE, _BEFORE, _BETWEEN = range(3)
# The bytes with which a white-space character can start in UTF-8.
_WHITE_SPACE_STARTS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def load_tokenizer(tokenizer_file: str) -> Tokenizer:
    """The tokenizer in a JSON file, set to neither truncate nor pad."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class CachingEncoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, but faster.

    A byte-level tokenizer never merges a word, with the space before it, into its neighbours.
    Texts are cut at such borders, each distinct segment is encoded once, and the ids are put
    together again. Any other kind of tokenizer gets each text whole. ``known`` remembers the
    first ``REMEMBERED_BYTES`` of segments with their ids. Encoders of one tokenizer may share it.
    """

    def __init__(self, tokenizer: Tokenizer, known: dict[str, pa.Array]):
        self._tokenizer = tokenizer
        self._borders = _borders(tokenizer)
        self._known = known
        known.setdefault("segments", pa.array([b""], pa.large_binary()))
        known.setdefault("ids", to_list_array(np.zeros(0, ID_TYPE), [0]))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        data, text_offsets = utf8_bytes(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        borders = self._borders[data[:-1], data[1:]]
        is_cut[:-2] = borders == _BEFORE
        is_cut[1:-1] |= borders == _BETWEEN
        is_cut[text_offsets] = True
        cuts = np.flatnonzero(is_cut)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers)
        ids = self._ids_of(segments)
        text_ends = ids.offsets.to_numpy()[np.searchsorted(cuts, text_offsets[1:-1])]
        return np.split(ids.values.to_numpy(), text_ends)

    def _ids_of(self, segments: pa.Array) -> pa.ListArray:
        known = len(self._known["segments"])
        coded = pa.concat_arrays(
            [self._known["segments"], segments]
        ).dictionary_encode()
        starts = range(known, len(coded.dictionary), _SEGMENTS_PER_CALL)
        new = (
            self._encoded(coded.dictionary[at : at + _SEGMENTS_PER_CALL])
            for at in starts
        )
        ids = pa.concat_arrays([self._known["ids"], *new])
        if coded.dictionary.nbytes <= CACHE_BYTES:
            self._known.update(segments=coded.dictionary, ids=ids)
        return ids.take(coded.indices[known:])

    def _encoded(self, segments: pa.Array) -> pa.ListArray:
        texts = [
            raw.decode(errors="replace")
            for raw in segments.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        return to_list_array(np.array(encoding.ids, ID_TYPE), counts)


def _borders(tokenizer: Tokenizer) -> np.ndarray:
    """For each two bytes in a row: whether a text may be cut before or between them."""
    borders = np.full((256, 256), _NOWHERE, np.uint8)
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and not any(
            t.lstrip or t.rstrip or t.single_word or " " in t.content for t in added
        )
    ):
        borders[ord(" ")] = _BEFORE
        borders[ord(" "), _WHITE_SPACE_STARTS] = _NOWHERE
        borders[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?\n"))] = (
            _BETWEEN
        )
        for token in added:
            for pair in pairwise(f" {token.content}".encode()):
                borders[pair] = _NOWHERE
    return borders
