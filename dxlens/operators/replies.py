"""From the request log to one row per extracted code mention.

``latest_replies`` picks the answer of each request group; ``decode_replies``
unwraps and parses it once into a VARIANT payload; the remaining steps read
that payload.  Everything is a narrow projection or a generator except the
per-group pick, which is a partial aggregation keyed by group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxlens.functions.codes import normalize_code
from dxlens.functions.replies import (
    envelope_text,
    parse_wrapped,
    response_text,
    strip_fences,
    variant_array_size,
    variant_string,
    wrapped_ok,
    wrapped_value,
)

GROUP_KEY = ("experiment_id", "member_id", "batch_group_range")


def latest_replies(log: DataFrame) -> DataFrame:
    """One row per request group with at least one ``ok`` row: the ``ok``
    row with the highest attempt, ties by highest request id.

    Repeated log lines are identical, so taking the maximum counts them
    once.  The maximum is a partial aggregate: each task keeps one row per
    group before the shuffle.  The request has a maximum of its own, so that
    responses stay where they are when only requests are read.
    """
    request = ("request_id", "attempt", "requested_at")
    order = ("attempt", "request_id", "requested_at")
    return (log.where(F.col("status") == F.lit("ok"))
               .groupBy(*GROUP_KEY).agg(F.max(F.struct(*order)).alias("request"),
                                        F.max(F.struct(*order, "llm_raw_response")).alias("best"))
               .select(*GROUP_KEY, *[f"request.{c}" for c in request], "best.llm_raw_response"))


def decode_replies(latest: DataFrame) -> DataFrame:
    """Add ``response_text`` (reply text out of its envelope), ``payload``
    (VARIANT, NULL when the fence-stripped text is not one JSON value) and
    ``parsed_ok``.

    Each parse is stored in its own column before anything reads it, so the
    raw response and the reply text are each parsed exactly once per row.
    """
    raw = F.col("llm_raw_response")
    d = latest.withColumn("_env", parse_wrapped(raw))
    d = d.withColumn("_env_ok", wrapped_ok(F.col("_env")))
    d = d.withColumn("response_text", envelope_text(F.col("_env"), F.col("_env_ok"), raw)) \
        .drop("_env", "_env_ok")
    d = d.withColumn("_body", parse_wrapped(strip_fences(F.col("response_text"))))
    d = d.withColumn("parsed_ok", wrapped_ok(F.col("_body")))
    d = d.withColumn("payload", wrapped_value(F.col("_body"), F.col("parsed_ok"))).drop("_body")
    return derived_fence(d)


def derived_fence(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row generator so that later filters on
    derived columns stay above it.

    Spark pushes a filter below the projections that compute its columns by
    substituting their expressions, so a filter on ``payload`` would repeat
    every parse in the filter.  Filters cannot move below a generator that
    produces the columns they test; ``inline_outer`` of a one-element array
    is such a generator and infers no filters of its own.
    """
    return df.select(F.inline_outer(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def unwrap_response(latest: DataFrame) -> DataFrame:
    """Reply text per answered group."""
    return latest.select(*GROUP_KEY, response_text(F.col("llm_raw_response")).alias("response_text"))


def parse_response(decoded: DataFrame) -> DataFrame:
    """Parse outcome per answered group; the payload as JSON text."""
    return decoded.select(*GROUP_KEY, "parsed_ok", F.to_json("payload").alias("payload_json"))



def has_code_list(payload) -> F.Column:
    """True when ``icd10_codes`` is an array (possibly empty)."""
    return F.try_variant_get(payload, "$.icd10_codes", "array<variant>").isNotNull()


def with_results(decoded: DataFrame) -> DataFrame:
    """Add the stored-result fields of a decoded reply: ``codes`` (VARIANT),
    ``batch_group_summary`` (text when a string) and ``num_codes_extracted``
    (array size; 0 when the payload or key is missing; NULL for JSON null
    or a non-array)."""
    p = F.col("payload")
    d = decoded.withColumn("_node", F.try_variant_get(p, "$.icd10_codes", "variant"))
    node = F.col("_node")
    size = F.array_size(F.try_variant_get(node, "$", "array<variant>")).cast("bigint")
    return (d.withColumn("codes", F.when(~F.is_variant_null(node), node))
             .withColumn("batch_group_summary", variant_string(p, "$.batch_group_summary"))
             .withColumn("num_codes_extracted",
                         F.when(node.isNull(), F.lit(0).cast("bigint")).otherwise(size))
             .drop("_node"))


def extraction_results(decoded: DataFrame, experiments: DataFrame) -> DataFrame:
    """One stored result per answered group, with experiment labels."""
    r = with_results(decoded)
    labels = experiments.select("experiment_id", "experiment_name",
                                F.col("model_name").alias("model_used"))
    r = r.join(labels, on="experiment_id", how="left")
    return r.select("experiment_id", "experiment_name",
                    F.col("member_id").alias("patient_id"), "batch_group_range",
                    F.to_json("codes").alias("icd10_codes_json"), "batch_group_summary",
                    "num_codes_extracted", "model_used")


def explode_codes(results: DataFrame, codes_col: str = "codes",
                  keep=("experiment_id", "patient_id", "batch_group_range"),
                  evidence_json: bool = False) -> DataFrame:
    """One row per element of the code list: of an array with its 0-based
    ``code_index``, or of an object's values with a NULL index.

    ``icd10_code`` is the element's ``code`` when it is a string; rows with
    a NULL or blank code are dropped after positions are assigned.
    ``evidence_json`` adds the element's evidence list as JSON text.  The
    flatten is a ``posexplode`` over each row (no shuffle), and the element
    fields are plain projections, so both run in generated code.
    """
    codes = F.col(codes_col)
    as_array = F.try_variant_get(codes, "$", "array<variant>")
    as_object = F.map_values(F.try_variant_get(codes, "$", "map<string,variant>"))
    # Items and the array flag are computed before the generator; anything
    # put beside a generator in one select is evaluated after it, per element.
    items = results.select(*keep, as_array.isNotNull().alias("_is_array"),
                           F.coalesce(as_array, as_object).alias("_items"))
    # The outer form infers no filters on the items (which Spark would copy
    # below the projections that parse them); rows without items come out
    # with a NULL element and are dropped by the code filter below.
    exploded = items.select(*keep, "_is_array",
                            F.posexplode_outer("_items").alias("_pos", "_v"))
    v = F.col("_v")
    # The filter names the code once: Spark copies it below the projection.
    coded = exploded.withColumn("icd10_code", variant_string(v, "$.code")) \
        .where(F.length(F.trim(F.col("icd10_code"))) > 0)
    return coded.select(
        *keep,
        "icd10_code",
        normalize_code(F.col("icd10_code")).alias("icd10_code_normalized"),
        F.try_variant_get(v, "$.justification", "string").alias("justification"),
        variant_array_size(v, "$.evidence", missing=0).alias("evidence_count"),
        F.when(F.col("_is_array"), F.col("_pos").cast("long")).alias("code_index"),
        *([F.to_json(F.try_variant_get(v, "$.evidence", "variant")).alias("evidence_json")]
          if evidence_json else []),
    )


def normalize_codes(codes: DataFrame) -> DataFrame:
    """Distinct raw codes with their normalized form."""
    return (codes.select("icd10_code").distinct()
                 .select("icd10_code", normalize_code(F.col("icd10_code"))
                         .alias("icd10_code_normalized")))
