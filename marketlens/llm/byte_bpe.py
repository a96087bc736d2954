"""Byte-level BPE encoding and decoding of whole texts.

A vocabulary is a file of ranks (one base64 token and its rank a line). Texts
are split by a pattern, and each piece is encoded on its own:

* an Aho-Corasick automaton over the tokens, bytes mapped to Latin-1
  characters, lists the tokens that start at each place of a piece;
* the longest is taken first; where the tokens chosen so far and the next one
  could not stand side by side in a merged text, the next shorter is tried,
  and a place from which nothing fits is left for good;
* whether two tokens can stand side by side is worked out once and remembered.

A text has exactly one sequence of tokens of which all neighbours fit, the one
that merging by rank gives, so the result equals exact merging while each
place of a piece is visited a bounded number of times.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: Splits a text into the pieces that are merged separately: contractions,
#: words, numbers and signs with a leading space, and white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: Words and token pairs remembered per Python worker.
REMEMBERED = 500_000

#: Stands for the rank of two parts that are never merged.
NEVER = 1 << 60


def read_ranks(path: str) -> bytes:
    """The content of a rank file, read once by the caller and sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def default_ranks_path() -> str:
    """`byte_bpe_50k.tiktoken` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        lines = (line.split() for line in ranks_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.longest = max(map(len, self.ranks))
        self.pieces_of = regex.compile(pattern).findall
        self._edges: dict[int, tuple[list[bytes], list[bytes]]] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._words: dict[str, bytes] = {}
        # All tokens end to end, to decode with array operations.
        sizes = np.zeros(max(self.tokens) + 1, np.int64)
        sizes[list(self.tokens)] = [len(token) for token in self.tokens.values()]
        self._sizes, self._starts = sizes, np.cumsum(sizes) - sizes
        joined = b"".join(self.tokens[rank] for rank in sorted(self.tokens))
        self._joined = np.frombuffer(joined, np.uint8)

    def edges(self, token: int) -> tuple[list[bytes], list[bytes]]:
        """The parts at the left and at the right end of a token while it is merged.

        Both lists go from a single byte to the whole token.
        """
        known = self._edges.get(token)
        if known is None:
            text = self.tokens[token]
            parts = [text[i : i + 1] for i in range(len(text))]
            left, right = [parts[0]], [parts[-1]]
            while len(parts) > 1:
                pairs = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                at = pairs.index(min(pairs))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                if parts[0] != left[-1]:
                    left.append(parts[0])
                if parts[-1] != right[-1]:
                    right.append(parts[-1])
            known = self._edges[token] = left, right
        return known

    def fits(self, left: int, right: int) -> bool:
        """Whether merging both tokens' text gives back just these two tokens.

        Follows the two parts that touch while each side is merged by rank: the
        tokens fit if no merge across the border ever comes before the next
        merge on either side. Of equal ranks the leftmost is merged first.
        """
        known = self._fits.get((left, right))
        if known is None:
            if len(self._fits) >= REMEMBERED:
                self._fits.clear()
            ours, theirs, ranks = self.edges(left)[1], self.edges(right)[0], self.ranks
            i = j = 0
            while True:
                across = ranks.get(ours[i] + theirs[j], NEVER)
                ours_next = ranks[ours[i + 1]] if i + 1 < len(ours) else NEVER
                theirs_next = ranks[theirs[j + 1]] if j + 1 < len(theirs) else NEVER
                if across < ours_next and across <= theirs_next and across < NEVER:
                    known = False
                    break
                if ours_next == theirs_next == NEVER:
                    known = True
                    break
                if ours_next <= theirs_next:
                    i += 1
                else:
                    j += 1
            self._fits[left, right] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one match of the split pattern."""
        ranks, fits, text = self.ranks, self.fits, piece.decode("latin-1")
        if piece in ranks:
            return [ranks[piece]]
        longest = self.automaton.longest_prefix
        chosen: list[int] = []
        places = [0]
        sizes = [longest(text[: self.longest])]  # at each place, the size to try next
        closed = set()
        while places[-1] < len(piece):
            place, size = places[-1], sizes[-1]
            while size:
                token = ranks.get(piece[place : place + size])
                if (
                    token is not None
                    and place + size not in closed
                    and (not chosen or fits(chosen[-1], token))
                ):
                    break
                size -= 1
            if size:
                sizes[-1] = size - 1
                chosen.append(token)
                places.append(place + size)
                sizes.append(longest(text[place + size : place + size + self.longest]))
            else:
                closed.add(place)
                places.pop()
                sizes.pop()
                chosen.pop()
        return chosen

    def _encode_pieces(self, text: str) -> bytes:
        pieces = (text,) if text[1:].isalpha() and text[0] == " " else self.pieces_of(text)
        ids = [token for piece in pieces for token in self.encode_piece(piece.encode())]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text, as 32-bit integers.

        A single space between two other characters always begins a piece, so
        texts are cut there and the ids of frequent words are remembered. A
        text with other white space beside a space is split as a whole.
        """
        first, *words = text.split(" ")
        known = self._words
        ids = list(map(known.get, words))
        if words and (not first or first[-1].isspace()):
            return np.frombuffer(self._encode_pieces(text), np.int32)
        if None in ids:
            if len(known) >= REMEMBERED:
                known.clear()
            for at, found in enumerate(ids):
                if found is None:
                    word = words[at]
                    if not word or word[0].isspace() or word[-1].isspace() and at + 1 < len(words):
                        return np.frombuffer(self._encode_pieces(text), np.int32)
                    ids[at] = found = self._encode_pieces(" " + word)
                    if len(word) <= 64 and not word[-1].isspace():
                        known[word] = found
        return np.frombuffer(self._encode_pieces(first) + b"".join(ids), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the token ids stand for."""
        sizes = self._sizes[ids]
        ends = np.cumsum(sizes)
        if not len(ids):
            return b""
        shift = np.repeat(self._starts[ids] - ends + sizes, sizes)
        return self._joined[shift + np.arange(ends[-1])].tobytes()


def encode(text: Column, ranks_path: str | None = None) -> Column:
    """The token ids of a text column, as array<int>; a NULL text counts as empty."""
    ranks = read_ranks(ranks_path or default_ranks_path())

    @arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = ByteBpe(ranks)
        for texts in batches:
            ids = [coder.encode(text.as_py() or "") for text in texts]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids or [ends[:0]])))

    return encoded(text)


def decode(ids: Column, ranks_path: str | None = None) -> Column:
    """The bytes that a column of token ids stands for; no bytes for NULL."""
    ranks = read_ranks(ranks_path or default_ranks_path())

    @arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = ByteBpe(ranks)
        for rows in batches:
            texts = [b"" if not row.is_valid else coder.decode(row.values.to_numpy()) for row in rows]
            yield pa.array(texts, pa.binary())

    return decoded(ids)
