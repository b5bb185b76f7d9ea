"""Experiment settings and the constants the jobs share."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Joins the texts of one request group, in batch order.
BATCH_SEPARATOR = "\n\n---BATCH SEPARATOR---\n\n"

# Default generation options of one extraction request.
DEFAULT_MAX_TOKENS = 8000
DEFAULT_TEMPERATURE = 0.0

# Rows per request group when an experiment splits a patient's history.
DEFAULT_CHUNK_SIZE = 8

# Production target for micro precision, recall and F1 (strictly above).
QUALITY_TARGET = 0.8

# Experiment the single-experiment reports look at unless told otherwise.
DEFAULT_REPORT_EXPERIMENT = "exp_chunk8_large"

# Id under which the model-free literal-code experiment is scored.
EXPLICIT_BASELINE_ID = "explicit_baseline"


@dataclass(frozen=True)
class Experiment:
    """One extraction experiment: who asks which model, how, and when.

    ``batch_group_size`` is the number of batch rows per request; ``None``
    sends a patient's whole history in one request.  ``run_at`` stamps the
    stored results; it defaults to the time the object is created.
    """

    experiment_id: str = "default"
    experiment_name: str = "Default Experiment"
    model_name: str = "unspecified-model"
    batch_group_size: int | None = None
    max_tokens: int = DEFAULT_MAX_TOKENS
    temperature: float = DEFAULT_TEMPERATURE
    run_at: _dt.datetime = field(
        default_factory=lambda: _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    )

    @classmethod
    def from_row(cls, row) -> "Experiment":
        """Build from a row of the experiments table."""
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls(
            experiment_id=d["experiment_id"],
            experiment_name=d["experiment_name"],
            model_name=d["model_name"],
            batch_group_size=d.get("batch_group_size"),
            max_tokens=d.get("max_tokens") if d.get("max_tokens") is not None else DEFAULT_MAX_TOKENS,
            temperature=d.get("temperature") if d.get("temperature") is not None else DEFAULT_TEMPERATURE,
            run_at=d.get("created_at") or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),
        )
