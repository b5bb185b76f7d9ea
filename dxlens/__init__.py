"""dxlens: batch extraction of diagnosis codes with a language model, and
multi-label scoring of the extracted codes, as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - declared-schema readers, result-table writers, seed CSV.
* ``functions`` - column expressions (code normalisation, reply parsing,
  exact half-up score rounding).
* ``operators`` - DataFrame -> DataFrame steps: staging, grouping, prompts,
  inference, reply flattening, scoring, reports, checks, diagnostics.
* ``plans``     - whole jobs that compose the operators and write the six
  result tables, plus one ``(spark, tables_dir)`` entry per report.
* ``streaming`` - Structured Streaming variants of staging and flattening.
"""

from dxlens.config import Experiment

__all__ = ["Experiment"]
