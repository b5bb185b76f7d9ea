"""Diagnostics of inputs, replies and scores.

Delivery problems (repeated or late batches, truth coverage), reply
problems (parse failures, missing code lists, wrong echoes), request sizes
against the context window, and error analysis by code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxlens.functions.replies import variant_string
from dxlens.operators.replies import has_code_list


def conflicting_batches(raw: DataFrame) -> DataFrame:
    """Batches delivered more than once for one patient and batch number:
    ``copies`` when every delivery has the same text, else ``conflict``."""
    text = F.col("batched_events")
    agg = (raw.where(F.col("batch_number").isNotNull())
              .groupBy("member_id", "batch_number")
              .agg(F.count(F.lit(1)).alias("row_count"),
                   (F.countDistinct(text) + F.max(text.isNull().cast("int"))).alias("distinct_texts"),
                   F.min("ingested_at").alias("first_ingested_at"),
                   F.max("ingested_at").alias("last_ingested_at"))
              .where(F.col("row_count") >= 2))
    kind = F.when(F.col("distinct_texts") == 1, F.lit("copies")).otherwise(F.lit("conflict"))
    return agg.select("member_id", "batch_number", "row_count",
                      F.col("distinct_texts").cast("long").alias("distinct_texts"),
                      kind.alias("kind"), "first_ingested_at", "last_ingested_at")


def late_batches(raw: DataFrame, latest: DataFrame, experiments: DataFrame) -> DataFrame:
    """Batch rows that arrived at or after an experiment ran, for patients
    the experiment had answered.

    Only three narrow columns of the batches take part, and the join is an
    equi-join on the patient, so AQE can split a hot patient's partition.
    """
    runs = experiments.where(F.col("created_at").isNotNull()) \
        .select("experiment_id", "created_at")
    answered = latest.select("experiment_id", "member_id").distinct().join(
        runs, on="experiment_id", how="inner")
    rows = raw.select("member_id", "batch_number", "ingested_at")
    return (rows.join(answered, "member_id", "inner")
                .where(F.col("ingested_at") >= F.col("created_at"))
                .select("experiment_id", "member_id", "batch_number", "ingested_at"))


def truth_coverage(raw: DataFrame, truth: DataFrame) -> DataFrame:
    """One row: how batches and truth cover each other, from one full
    outer join of the distinct ids on each side."""
    batch_ids = raw.select("member_id").distinct().withColumn("_in_batches", F.lit(True))
    truth_ids = truth.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("_truth_rows"),
        F.count_if(F.col("expected_icd10_codes").isNull()).alias("_null_lists"))
    both = batch_ids.join(truth_ids, "member_id", "full")
    in_b = F.col("_in_batches").isNotNull()
    in_t = F.col("_truth_rows").isNotNull()
    return both.agg(
        F.count_if(in_b).alias("patients"),
        F.count_if(in_b & ~in_t).alias("without_truth"),
        F.count_if(in_t).alias("truth_ids"),
        F.count_if(in_t & ~in_b).alias("truth_without_batches"),
        F.count_if(F.col("_truth_rows") >= 2).alias("repeated_truth"),
        F.coalesce(F.sum("_null_lists"), F.lit(0)).cast("long").alias("null_code_lists"),
    )


def evidence_coverage(codes: DataFrame) -> DataFrame:
    """Per experiment: mentions, mentions with evidence, share and mean."""
    return (codes.groupBy("experiment_id")
                 .agg(F.count(F.lit(1)).alias("mentions"),
                      F.count_if(F.col("evidence_count") > 0).alias("with_evidence"),
                      F.avg("evidence_count").alias("mean_evidence"))
                 .select("experiment_id", "mentions", "with_evidence",
                         (F.col("with_evidence") / F.col("mentions")).alias("evidence_share"),
                         "mean_evidence"))


def reply_echo_mismatches(decoded: DataFrame) -> DataFrame:
    """Parsed replies whose echoed patient id or range differs from the
    request (a missing or non-string echo differs from everything)."""
    p = F.col("payload")
    echoed = decoded.where(F.col("parsed_ok")).select(
        "experiment_id", "member_id", "batch_group_range",
        variant_string(p, "$.patient_id").alias("echoed_patient_id"),
        variant_string(p, "$.batch_group_range").alias("echoed_range"))
    same = F.coalesce(F.col("echoed_patient_id") == F.col("member_id"), F.lit(False)) & \
        F.coalesce(F.col("echoed_range") == F.col("batch_group_range"), F.lit(False))
    return echoed.where(~same)


def group_token_estimates(groups: DataFrame) -> DataFrame:
    """``estimated_tokens`` (characters of the joined text / 4) per group,
    from groups built with ``text=False``."""
    return groups.withColumn("estimated_tokens",
                             F.col("text_chars").cast("double") / F.lit(4.0))


def token_budget(estimates: DataFrame) -> DataFrame:
    """Per experiment: groups, patients, total and largest token estimate."""
    return estimates.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("groups"),
        F.countDistinct("patient_id").alias("patients"),
        F.sum("estimated_tokens").alias("total_estimated_tokens"),
        F.max("estimated_tokens").alias("max_estimated_tokens"))


def oversized_groups(estimates: DataFrame, limit: float) -> DataFrame:
    """Groups whose token estimate is strictly above ``limit``."""
    return estimates.where(F.col("estimated_tokens") > F.lit(float(limit))).select(
        "experiment_id", "patient_id", "batch_group_range", "num_batches", "estimated_tokens")


def token_percentiles(estimates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of group token estimates per experiment
    (rank error about ``1/accuracy``), and the exact maximum."""
    q = F.percentile_approx("estimated_tokens", [0.5, 0.9, 0.99], accuracy)
    return estimates.groupBy("experiment_id").agg(
        q.alias("_q"), F.max("estimated_tokens").alias("max_tokens_group")).select(
        "experiment_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"), "max_tokens_group")


def reply_problems(decoded: DataFrame) -> DataFrame:
    """Add ``reason``: ``unparsed``, ``no_code_list`` or NULL for a usable
    reply (an array, even empty)."""
    reason = (F.when(~F.col("parsed_ok"), F.lit("unparsed"))
               .when(~has_code_list(F.col("payload")), F.lit("no_code_list")))
    return decoded.withColumn("reason", reason)


def quarantine_bad_replies(decoded: DataFrame) -> DataFrame:
    """Answered replies with no usable code list, with the reason."""
    return (reply_problems(decoded).where(F.col("reason").isNotNull())
            .select("experiment_id", "member_id", "batch_group_range", "request_id", "reason",
                    "llm_raw_response"))


def parse_failure_rates(log: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per experiment of the log: answered groups, unparsed replies, replies
    without a code list, groups never answered and failed attempts."""
    problems = reply_problems(decoded).groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("answered"),
        F.count_if(F.col("reason") == "unparsed").alias("unparsed"),
        F.count_if(F.col("reason") == "no_code_list").alias("no_code_list"))
    ok = F.col("status") == F.lit("ok")
    per_group = log.groupBy("experiment_id", "member_id", "batch_group_range").agg(
        F.max(ok.cast("int")).alias("_has_ok"))
    unanswered = per_group.groupBy("experiment_id").agg(
        F.count_if(F.col("_has_ok") == 0).alias("unanswered"))
    failed = log.groupBy("experiment_id").agg(
        F.countDistinct(F.when(~ok, F.col("request_id"))).alias("failed_attempts"))
    out = unanswered.join(failed, "experiment_id", "full").join(problems, "experiment_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "experiment_id",
        F.coalesce("answered", zero).alias("answered"),
        F.coalesce("unparsed", zero).alias("unparsed"),
        F.coalesce("no_code_list", zero).alias("no_code_list"),
        F.coalesce("unanswered", zero).alias("unanswered"),
        F.coalesce("failed_attempts", zero).alias("failed_attempts"),
        F.when(F.coalesce("answered", zero) > 0,
               F.col("unparsed") / F.col("answered")).alias("unparsed_rate"))


def per_code_accuracy(matches: DataFrame) -> DataFrame:
    """Per experiment and code: records where the code is found (tp),
    wrongly added (fp) or missed (fn); unrounded precision and recall."""
    ext = F.col("extracted_codes_array")
    exp = F.array_distinct(F.coalesce("expected_codes_array", F.array().cast("array<string>")))
    rows = matches.select("experiment_id", ext.alias("_x"), exp.alias("_e"),
                          F.explode(F.array_union(ext, exp)).alias("code"))
    in_x = F.array_contains("_x", F.col("code"))
    in_e = F.array_contains("_e", F.col("code"))
    agg = rows.groupBy("experiment_id", "code").agg(
        F.count_if(in_x & in_e).alias("tp"),
        F.count_if(in_x & ~in_e).alias("fp"),
        F.count_if(~in_x & in_e).alias("fn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return agg.select("experiment_id", "code", "tp", "fp", "fn",
                      F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
                      F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"))


def approx_distinct_codes(codes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct normalized codes and of coded
    patients per experiment (relative standard deviation ``rsd``)."""
    return codes.groupBy("experiment_id").agg(
        F.approx_count_distinct("icd10_code_normalized", rsd).alias("distinct_codes"),
        F.approx_count_distinct("patient_id", rsd).alias("distinct_patients"))


def retry_outcomes(log: DataFrame) -> DataFrame:
    """Per experiment: request groups, groups answered on the first attempt,
    groups with a failed attempt, failed groups later answered, and groups
    never answered.  Two partial aggregations: per group, then per
    experiment."""
    ok = F.col("status") == F.lit("ok")
    per_group = log.groupBy("experiment_id", "member_id", "batch_group_range").agg(
        F.max(ok.cast("int")).alias("_ok"),
        F.max((~ok).cast("int")).alias("_failed"),
        F.max((ok & (F.col("attempt") == 1)).cast("int")).alias("_first_ok"))
    return per_group.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("_first_ok") == 1).alias("first_attempt_ok"),
        F.count_if(F.col("_failed") == 1).alias("needed_retry"),
        F.count_if((F.col("_failed") == 1) & (F.col("_ok") == 1)).alias("recovered"),
        F.count_if(F.col("_ok") == 0).alias("never_answered"))
