"""Column expressions over the multi-valued ``tags`` string.

A tags value is an ordered list of tag names joined by a separator (``/``).
All helpers are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them needs a Python worker.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_pieces(tags: Column | str, sep: str = SEPARATOR) -> Column:
    """Raw pieces of a tags value; null in, null out; ``''`` gives ``['']``."""
    return F.split(_col(tags), re.escape(sep), -1)


def normalise_tag(piece: Column) -> Column:
    """Trim spaces (not tabs) and lower-case one piece."""
    return F.lower(F.trim(piece))


def tag_tokens(tags: Column | str, sep: str = SEPARATOR) -> Column:
    """Normalised tokens in order; empty ones dropped, repeats kept."""
    return F.filter(F.transform(tag_pieces(tags, sep), normalise_tag), lambda t: t != F.lit(""))


def lateral_tag_tokens(tags: Column | str, sep: str = SEPARATOR) -> Column:
    """Tokens tested for emptiness before trimming, so a spaces-only piece gives ``''``."""
    pieces = F.filter(tag_pieces(tags, sep), lambda p: p != F.lit(""))
    return F.transform(pieces, normalise_tag)


def first_tag(tags: Column | str, sep: str = SEPARATOR) -> Column:
    """The first normalised token, or null when there is none."""
    return F.get(tag_tokens(tags, sep), 0)
