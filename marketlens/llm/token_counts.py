"""Numbers of tokens of whole texts under a SentencePiece model.

Only lengths leave the Python workers, never token ids. Texts are cut at safe
boundaries, before a space that follows another character: no piece of the
model reaches across such a place, so the counts of the segments add up to the
count of the text, however long it is. Counts of frequent segments are
remembered; the others are encoded in batches of about equal numbers of bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: Bytes of text given to the tokenizer at once.
BATCH_BYTES = 1 << 20

#: Segments whose counts are remembered per Python worker, and the longest of them. Text without
#: spaces is one segment and hardly ever comes again.
REMEMBERED, LONGEST_REMEMBERED = 1_000_000, 40

#: A piece that would reach across a boundary, and the sign for a space.
_ACROSS, _SPACE = re.compile("[^▁]▁"), "▁"


def default_model_path() -> str:
    """`piece_bpe_32k.model` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class TokenCounter:
    """Counts tokens without begin, end or other added special tokens."""

    def __init__(self, model: bytes, batch_bytes: int = BATCH_BYTES) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.batch_bytes = batch_bytes
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(map(_ACROSS.search, pieces)):
            raise ValueError("pieces of this model reach across spaces; texts can't be cut there")
        self._known: dict[str, int] = {}

    def segments(self, text: str) -> list[str]:
        """The parts of a text, each without the one space that begins it.

        The model puts that space back, as it does before a whole text.
        """
        text = text.replace(_SPACE, " ")
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return [part[1:] for part in re.findall(" +[^ ]*", " " + text)] if text else []
        return text.split(" ") if text else []

    def learn(self, segments: set[str]) -> None:
        """Encodes segments that have no remembered count."""
        batch: list[str] = []
        size = 0
        for segment in segments:
            batch.append(segment)
            size += len(segment.encode())
            if size >= self.batch_bytes:
                self._encode(batch)
                batch, size = [], 0
        self._encode(batch)

    def _encode(self, batch: list[str]) -> None:
        self._known.update(zip(batch, map(len, self.model.encode(batch, num_threads=1))))
        self._known[""] = 1  # a space that ends a text; the model puts none before nothing

    def count(self, text: str) -> int:
        """The number of tokens of one text."""
        segments, known = self.segments(text), self._known
        try:
            return sum(map(known.__getitem__, segments))
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            new = {segment for segment in segments if segment not in known}
            self.learn(new)
            total = sum(map(known.__getitem__, segments))
            for segment in new:
                if len(segment) > LONGEST_REMEMBERED:
                    del known[segment]
            return total


def n_tokens(text: Column, model_path: str | None = None) -> Column:
    """The number of tokens of a text column, as long; a NULL text counts as empty."""
    with open(model_path or default_model_path(), "rb") as file:
        model = file.read()

    @arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(model)
        for texts in batches:
            yield pa.array([counter.count(text.as_py() or "") for text in texts], pa.int64())

    return counted(text)
