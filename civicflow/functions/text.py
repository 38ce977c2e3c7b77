"""Text matching and column-name normalization."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.functions._cols import col


def case_fold_lower(c: Column | str) -> Column:
    return F.lower(col(c))


def case_fold_upper(c: Column | str) -> Column:
    return F.upper(col(c))


def contains_ci(c: Column | str, text: str) -> Column:
    """Case-insensitive substring test; NULL input gives NULL (dropped by a filter).

    The text is matched literally, so ``%`` or ``_`` in it are not wildcards.
    """
    return F.lower(col(c)).contains(text.lower())


def equals_ci(c: Column | str, values: str | Iterable[str]) -> Column:
    """Case-insensitive whole-value match against one or several values.

    Only case is folded: padding is significant, so ``' Elevator'`` does not
    equal ``'elevator'``.
    """
    vals = [values] if isinstance(values, str) else list(values)
    return F.upper(col(c)).isin([v.upper() for v in vals])


def type_key(c: Column | str) -> Column:
    """Request type as a grouping key: without white space around it, in lower case."""
    return F.lower(F.btrim(col(c), F.lit(" \t\n\x0b\f\r")))


_LEADING_NON_ALPHA = re.compile(r"^[^a-z]+")
_UNDERSCORE_RUNS = re.compile(r"_+")


def normalize_name(name: str) -> str:
    """Trim and lower-case, drop leading characters outside a-z, collapse
    runs of ``_``; an empty result becomes ``col``. Interior spaces stay."""
    s = name.strip().lower()
    s = _LEADING_NON_ALPHA.sub("", s)
    s = _UNDERSCORE_RUNS.sub("_", s)
    return s or "col"


def normalize_names(names: Iterable[str]) -> list[str]:
    """Normalize every name; a later name that collides with an earlier one
    gets ``_2``, ``_3``, ... so the result has no duplicates."""
    out: list[str] = []
    taken: set[str] = set()
    for name in names:
        base = normalize_name(name)
        new, n = base, 1
        while new in taken:
            n += 1
            new = f"{base}_{n}"
        taken.add(new)
        out.append(new)
    return out
