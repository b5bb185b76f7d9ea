"""Diagnosis-code expressions: normalisation, truth splitting, literal codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A code written literally in clinical text: a capital letter, a digit, a
# digit or capital letter, then optionally a dot and one to four digits or
# capitals.  Word boundaries are ASCII-only (letter, digit or underscore),
# spelled out as look-arounds because Java's \b also treats non-ASCII
# letters as word characters.
EXPLICIT_CODE_PATTERN = (
    r"(?<![A-Za-z0-9_])[A-Z][0-9][0-9A-Z](?:\.[0-9A-Z]{1,4})?(?![A-Za-z0-9_])"
)


def normalize_code(code: Column) -> Column:
    """Delete every character outside ``[A-Za-z0-9.]``, then upper-case.

    Idempotent; keeps the dot, so ``E119`` and ``E11.9`` stay different.
    """
    return F.upper(F.regexp_replace(code, r"[^A-Za-z0-9.]", ""))


def expected_code_array(codes: Column) -> Column:
    """Expected code list -> array: drop ASCII spaces, split on commas.

    Empty pieces and repeats are kept (``'I10,'`` gives ``['I10', '']``),
    case is kept, NULL stays NULL.
    """
    return F.split(F.regexp_replace(codes, " ", ""), ",", -1)


def explicit_codes(text: Column) -> Column:
    """All non-overlapping literal codes in ``text``, left to right."""
    return F.regexp_extract_all(text, F.lit(EXPLICIT_CODE_PATTERN), 0)
