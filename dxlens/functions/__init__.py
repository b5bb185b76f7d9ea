"""Column expressions shared by the operators.  All are Spark built-ins, so
they stay inside whole-stage code generation."""

from dxlens.functions.codes import (
    EXPLICIT_CODE_PATTERN,
    expected_code_array,
    explicit_codes,
    normalize_code,
)
from dxlens.functions.replies import (
    response_text,
    strip_fences,
    variant_array_size,
    variant_string,
)
from dxlens.functions.scores import (
    half_up_mean,
    half_up_ratio,
    score_units,
    two_places,
)

__all__ = [
    "EXPLICIT_CODE_PATTERN",
    "expected_code_array",
    "explicit_codes",
    "normalize_code",
    "response_text",
    "strip_fences",
    "variant_array_size",
    "variant_string",
    "half_up_mean",
    "half_up_ratio",
    "score_units",
    "two_places",
]
