"""Sources and sinks: declared-schema readers, the result store, seed CSV."""
from dxlens.sources.tables import (
    SOURCE_TABLES,
    publish_view,
    read_experiments,
    read_expected_codes,
    read_model_replies,
    read_patient_batches,
    read_seed_csv,
    read_source,
)

__all__ = [
    "SOURCE_TABLES",
    "publish_view",
    "read_experiments",
    "read_expected_codes",
    "read_model_replies",
    "read_patient_batches",
    "read_seed_csv",
    "read_source",
]
