"""Token counts at prefixes of a text, for length limits and token budgets.

Byte-level BPE never merges across the pieces that its split pattern makes, so
the count at the end of a piece is the count at the end of the piece before
plus the piece's own. One pass stores these sums; any prefix, limit or budget
is then answered from them by encoding at most the piece that the cut falls in.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: Split pattern of byte-level BPE vocabularies.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters that every Unicode version splits alike; other texts go to the library whole.
PLAIN = regex.compile(r"[\t\n\r\x20-\x7e\xa1-ɏΑ-ΡА-я–-„…€一-龥]*")
_CACHED_PIECES = 1_000_000


class _PieceCounts(dict):
    """Tokens of a piece, encoded once."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= 64:
            if len(self) >= _CACHED_PIECES:
                self.clear()
            self[piece] = n
        return n


class PrefixCounter:
    """Exact token counts at prefixes of texts under one byte-level BPE tokenizer.

    ``definition`` is the content of the tokenizer's JSON file. Its special
    strings count as one token each wherever a text holds them.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.counts = _PieceCounts(self.tokenizer)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def table(self, text: str) -> tuple[list[int], list[int]]:
        """Ends of the text's pieces in characters, and the tokens up to each end."""
        if not PLAIN.fullmatch(text) or self.special.search(text):
            return self._whole(text)
        pieces = PIECE.findall(text)
        return list(accumulate(map(len, pieces))), list(accumulate(map(self.counts.__getitem__, pieces)))

    def _whole(self, text: str) -> tuple[list[int], list[int]]:
        """As :meth:`table`, with the library's tokens as pieces."""
        offsets = self.tokenizer.encode(text, add_special_tokens=False).offsets
        last = [i for i, (_, end) in enumerate(offsets) if i + 1 == len(offsets) or offsets[i + 1][0] >= end]
        return [offsets[i][1] for i in last], [i + 1 for i in last]

    def count_at(self, text: str, end: int, table: tuple[list[int], list[int]] | None = None) -> int:
        """Tokens of ``text[:end]``, encoding only what follows the last sure piece."""
        ends, counts = table or self.table(text)
        i = bisect_right(ends, end) - 1
        if i >= 0 and ends[i] == end and PLAIN.fullmatch(text):
            return counts[i]
        if not PLAIN.fullmatch(text) or self.special.search(text):
            return len(self.tokenizer.encode(text[:end], add_special_tokens=False).ids)
        while i >= 0 and text[ends[i] - 1].isspace():  # a run of white space splits by what follows it
            i -= 1
        base, start = (counts[i], ends[i]) if i >= 0 else (0, 0)
        return base + sum(map(self.counts.__getitem__, PIECE.findall(text[start:end])))

    def cut(self, text: str, budget: int, table: tuple[list[int], list[int]] | None = None) -> int:
        """Characters that the first ``budget`` tokens of ``text`` cover in full."""
        ends, counts = table or self.table(text)
        i = bisect_right(counts, budget)
        start, left = (ends[i - 1], budget - counts[i - 1]) if i else (0, budget)
        if i == len(ends) or left <= 0:
            return start
        offsets = self.tokenizer.encode(text[start : ends[i]], add_special_tokens=False).offsets
        while left and offsets[left][0] < offsets[left - 1][1]:  # a character split between tokens
            left -= 1
        return start + (offsets[left - 1][1] if left else 0)


def count_tokens(
    df: DataFrame,
    tokenizer_file: str,
    limit: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefixes: bool = False,
) -> DataFrame:
    """Bytes and tokens of every whole text, and where ``limit`` tokens end.

    Returns ``id_col``, ``n_bytes``, ``n_tokens``, ``over_limit`` and
    ``limit_chars`` (characters within the first ``limit`` tokens), one row per
    input row. With ``prefixes`` it adds the stored table as ``prefix_ends``
    and ``prefix_tokens``. A null text counts as empty; other columns and
    their names don't matter.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    fields = [
        T.StructField(id_col, df.schema[id_col].dataType),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("over_limit", T.BooleanType()),
        T.StructField("limit_chars", T.LongType()),
    ]
    if prefixes:
        fields += [T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("prefix_ends", "prefix_tokens")]
    names = [f.name for f in fields]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(definition)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                text = text or ""
                table = ends, counts = counter.table(text)
                n = counts[-1] if counts else 0
                chars = counter.cut(text, limit, table) if n > limit else len(text)
                rows.append((len(text.encode()), n, n > limit, chars, *((ends, counts) if prefixes else ())))
            kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), *[pa.list_(pa.int32())] * 2]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return df.select(id_col, text_col).mapInArrow(count, T.StructType(fields))
