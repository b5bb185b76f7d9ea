"""Structured Streaming versions of staging and code flattening."""

from dxlens.streaming.jobs import stream_extracted_codes, stream_stage_batches

__all__ = ["stream_extracted_codes", "stream_stage_batches"]
