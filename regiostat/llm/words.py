"""Words and white space of texts, as every operator of this package counts them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space is the space and the ASCII controls from tab to carriage return;
# everything else belongs to words.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"


def text_or_empty(text: Column) -> Column:
    """The text; empty where it is NULL."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; 0 for NULL and empty texts."""
    return F.regexp_count(text_or_empty(text), F.lit(f"{WORD}+")).cast("long")


def word_slice(text: Column, start: Column, end: Column) -> Column:
    """Words ``start`` (from 0) to ``end`` (exclusive) with the white space after each."""
    trimmed = F.regexp_replace(text, f"^{SPACE}+", "")
    words = F.split(trimmed, f"(?<={SPACE})(?={WORD})")
    return F.array_join(F.slice(words, (start + 1).cast("int"), (end - start).cast("int")), "")


def text_ranges(texts: pa.Array, size: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts with about ``size`` bytes each, or with one longer text.

    Tasks that work on many texts at once take one range after another to keep within their memory.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = (np.flatnonzero(np.diff(ends // size)) + 1).tolist()
    return ((a, b) for a, b in zip([0, *cuts], [*cuts, len(texts)], strict=True) if a < b)
