"""Fast encoding of whole texts with a lower-casing word-piece vocabulary.

The same ids as the tokenizer file gives, several times faster: a slice of
documents is cut at white space, each of its distinct words is encoded once,
and the documents are put together from the words' ids. Only vocabularies whose
words end in ``</w>`` and whose text is lower-cased first can be used this way.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from entityflow.llm import shingles
from entityflow.llm.shingles import document_runs, text_slices, word_hashes

SLICE_BYTES = 8 << 20
WORDS_TOGETHER = 20_000
WORD_END = "</w>"

# The vocabulary's own rule for cutting text into pieces; a zero byte, which stands between words, is one too.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}\x00]+|\x00")


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = {chr(b): b for b in printable}
    return names | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}


def _word_spans(offsets: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chosen words begin and end, white space after them included, given where all words start."""
    begin = starts[chosen]
    return begin, np.minimum(np.append(starts, offsets[-1])[chosen + 1], offsets[np.searchsorted(offsets, begin, "right")])


class WordEncoder:
    """Encodes whole texts to the ids that the tokenizer file gives; none are added around a text."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self._special = [token.content for token in self.whole.get_added_tokens_decoder().values()]
        self.size = self.whole.get_vocab_size()
        names, ranks = _byte_names(), {}
        self._ends = np.zeros(self.size, bool)
        for token, i in json.loads(Path(path).read_text())["model"]["vocab"].items():
            ends = token.endswith(WORD_END) and token != WORD_END
            # A zero byte marks the end of a piece.
            ranks[bytes(names[c] for c in (token[: -len(WORD_END)] if ends else token)) + b"\0" * ends] = i
            self._ends[i] = ends
        self._pieces = tiktoken.Encoding("pieces", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids end."""
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        text = b"\0".join([*words, b""]).decode()
        # The two encoders differ on text that holds the mark itself or a special token, and on a capital sigma.
        if text.count("\0") > len(words) or any(x in text for x in ("\u03a3", *self._special)):
            found = [x.ids for x in self.whole.encode_batch([w.decode() for w in words], add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.uint32), np.cumsum([len(ids) for ids in found])
        pieces = _PIECES.findall((text if text.isascii() else unicodedata.normalize("NFC", text)).lower())
        ids = self._pieces.encode_to_numpy("\0".join(pieces), disallowed_special=())
        before = np.flatnonzero(np.fromiter((x == "\0" for x in pieces), bool, len(pieces))) - np.arange(len(words))
        return ids, np.append(0, np.flatnonzero(self._ends[ids]) + 1)[before]

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in order; a null text has none."""
        for _, data, offsets in text_slices(column, SLICE_BYTES):
            # Each run keeps only its distinct words and small numbers for the rest, so a large slice needs little memory.
            runs, found = [], []
            for first, last in document_runs(offsets, shingles.SLICE_BYTES):
                own = offsets[first : last + 1] - offsets[first]
                hashes, at, starts = word_hashes(data[offsets[first] : offsets[last]], own)
                distinct, chosen, which = np.unique(hashes, return_index=True, return_inverse=True)
                begin, stop = _word_spans(own, starts, chosen)
                runs.append((at, which.astype(np.int32)))
                found.append((distinct, begin + offsets[first], stop + offsets[first]))
            hashes, begin, stop = (np.concatenate(x) for x in zip(*found, strict=True))
            _, chosen, word = np.unique(hashes, return_index=True, return_inverse=True)
            encoded, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
            for some in np.split(chosen, range(WORDS_TOGETHER, len(chosen), WORDS_TOGETHER)):
                spans = zip(begin[some].tolist(), stop[some].tolist(), strict=True)
                ids, ends = self._encode_words([data[a:b].tobytes().strip() for a, b in spans])
                encoded.append(ids)
                counts.append(np.diff(ends, prepend=0))
            ids, counts = np.concatenate(encoded), np.concatenate(counts)
            ends = np.cumsum(counts)
            done = 0
            for (at, which), (distinct, _, _) in zip(runs, found, strict=True):
                rows = word[done : done + len(distinct)][which]
                done += len(distinct)
                sizes = counts[rows]
                upto = np.append(0, np.cumsum(sizes))
                places = np.repeat(ends[rows] - upto[1:], sizes) + np.arange(upto[-1])
                yield from np.split(ids[places], upto[at[1:-1]])


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process and file."""
    return WordEncoder(path)
