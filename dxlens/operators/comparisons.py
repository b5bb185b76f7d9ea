"""Comparisons between experiments: near misses, drift, votes, cost, time.

Inputs are the tables of :mod:`dxlens.operators.evaluate` (code sets, matches
and record metrics), the request log and the metered usage of its requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dxlens.functions.codes import explicit_codes
from dxlens.functions.replies import evidence_date, variant_string
from dxlens.functions.scores import half_up_ratio
from dxlens.operators.replies import derived_fence


def _category(code: Column) -> Column:
    """First three characters of a code; NULL when it has fewer."""
    return F.when(F.char_length(code) >= 3, F.substring(code, 1, 3))


def _expected() -> Column:
    return F.coalesce("expected_codes_array", F.array().cast("array<string>"))


def category_matches(matches: DataFrame) -> DataFrame:
    """Record scores that also credit codes of an expected code's category.

    ``near_codes`` miss the expected code but share its category;
    ``wrong_codes`` don't.  An expected piece is credited when an extracted
    code equals it or shares its category.
    """
    m = matches.withColumn("_expected", _expected())
    others = F.array_except("extracted_codes_array", "_expected")
    expected_categories = F.transform("_expected", _category)
    m = m.withColumn("near_codes", F.array_sort(F.filter(
        others, lambda c: F.array_contains(expected_categories, _category(c)))))
    extracted_categories = F.transform("extracted_codes_array", _category)
    credited = F.filter("_expected", lambda c: F.array_contains("extracted_codes_array", c)
                        | F.array_contains(extracted_categories, _category(c)))
    m = m.withColumn("wrong_codes", F.array_sort(F.array_except(others, "near_codes"))) \
        .withColumn("credited_expected", F.size(credited).cast("long"))
    right = F.col("true_positives") + F.size("near_codes")
    credit, extracted, expected = (F.col(c) for c in (
        "credited_expected", "num_extracted", "num_expected"))
    return m.select(
        "experiment_id", "patient_id", "true_positives", "near_codes", "wrong_codes",
        "credited_expected",
        half_up_ratio(right, extracted).alias("category_precision"),
        half_up_ratio(credit, expected).alias("category_recall"),
        # 2PR / (P + R) of the unrounded ratios, as one fraction of integers.
        half_up_ratio(2 * right * credit, right * expected + credit * extracted)
        .alias("category_f1"))


def code_drift(code_sets: DataFrame, experiments: DataFrame) -> DataFrame:
    """Share of an experiment's records that mention each code, beside the share
    in the experiment run before it.

    ``code_sets`` is read twice, so pass a stored table.  Every code gets a row
    for every experiment with records; these come from one array with an element
    per experiment, which is exploded per distinct code.
    """
    sets = code_sets.join(experiments.select("experiment_id", "created_at"), "experiment_id")
    runs = sets.groupBy("created_at", "experiment_id").agg(F.count(F.lit(1)).alias("records")) \
        .agg(F.sort_array(F.collect_list(F.struct("created_at", "experiment_id", "records"))).alias("r"))
    counts = sets.select("experiment_id", F.explode("extracted_codes_array").alias("code")) \
        .groupBy("code", "experiment_id").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("code").agg(F.map_from_entries(F.collect_list(F.struct("experiment_id", "n"))).alias("n"))
    rows = counts.withColumn("runs", runs.scalar()).select(
        "code", "n", "runs", F.posexplode("runs").alias("at", "run"))
    before = F.when(F.col("at") > 0, F.get("runs", F.col("at") - 1))

    def with_code(run: Column) -> Column:
        return F.coalesce(F.try_element_at("n", run["experiment_id"]), F.lit(0).cast("long"))

    return rows.withColumn("before", before).select(
        F.col("run.experiment_id").alias("experiment_id"), "code",
        F.col("run.records").alias("records"), with_code(F.col("run")).alias("records_with_code"),
        (with_code(F.col("run")) / F.col("run.records")).alias("share"),
        F.when(F.col("before").isNotNull(), with_code(F.col("before")) / F.col("before.records"))
        .alias("previous_share"))


def consensus_sets(code_sets: DataFrame, experiment_id: str) -> DataFrame:
    """Per patient, the codes found by more than half of the experiments that
    found any, in the shape of code sets with the number of ``voters``.

    ``code_sets`` is read twice, so pass a stored table.
    """
    voters = code_sets.groupBy("patient_id").agg(F.count(F.lit(1)).alias("voters"))
    votes = code_sets.select("patient_id", F.explode("extracted_codes_array").alias("code")) \
        .groupBy("patient_id", "code").agg(F.count(F.lit(1)).alias("votes"))
    return votes.join(voters, "patient_id").where("2 * votes > voters") \
        .groupBy("patient_id", "voters") \
        .agg(F.array_sort(F.collect_list("code")).alias("extracted_codes_array")) \
        .select(F.lit(experiment_id).alias("experiment_id"),
                F.lit("Majority of all experiments").alias("experiment_name"), "patient_id",
                "extracted_codes_array", F.size("extracted_codes_array").cast("long").alias("num_extracted"),
                "voters")


def f1_confidence(metrics: DataFrame) -> DataFrame:
    """Micro F1 per experiment with its jackknife error over patients.

    Each patient is left out once, with all its records: the totals less the
    patient's own counts give that F1, so no pass per patient is needed.
    """
    counts = ("true_positives", "false_positives", "false_negatives")
    patients = metrics.groupBy("experiment_id", "patient_id").agg(*[F.sum(c).alias(c) for c in counts])
    totals = metrics.groupBy("experiment_id").agg(*[F.sum(c).alias(f"all_{c}") for c in counts])

    def f1(tp: Column, fp: Column, fn: Column) -> Column:
        return F.when(tp == 0, F.lit(0.0)).otherwise(2 * tp / (2 * tp + fp + fn))

    without = patients.join(totals, "experiment_id").select(
        "experiment_id", f1(*[F.col(f"all_{c}") for c in counts]).alias("micro_f1"),
        f1(*[F.col(f"all_{c}") - F.col(c) for c in counts]).alias("f1"))
    found = without.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("patients"), F.max("micro_f1").alias("micro_f1"),
        F.var_pop("f1").alias("spread"))
    many = F.col("patients") > 1
    margin = 1.96 * F.col("standard_error")
    return found.withColumn(
        "standard_error", F.when(many, F.sqrt((F.col("patients") - 1) * F.col("spread")))).select(
        "experiment_id", "patients", "micro_f1", "standard_error",
        F.when(many, F.greatest(F.lit(0.0), F.col("micro_f1") - margin)).alias("low"),
        F.when(many, F.least(F.lit(1.0), F.col("micro_f1") + margin)).alias("high"))


def metered(log: DataFrame, usage: DataFrame, *labels: str) -> DataFrame:
    """One row per logged request with its usage; repeated lines count once."""
    return log.select("request_id", *labels).dropDuplicates(["request_id"]).join(
        usage.dropDuplicates(["request_id"]), "request_id", "left")


def experiment_cost(log: DataFrame, usage: DataFrame, prices: DataFrame, experiments: DataFrame,
                    summary: DataFrame) -> DataFrame:
    """Tokens and money per experiment, in total and per correctly found code.

    Failed attempts count too.  The cost is NULL for a model without a price.
    """
    tokens = ("prompt_tokens", "completion_tokens")
    used = metered(log, usage, "experiment_id").groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("prompt_tokens").isNull() | F.col("completion_tokens").isNull()).alias("unmetered"),
        *[F.sum(c).alias(c) for c in tokens])
    cost = (F.col("prompt_tokens") * F.col("prompt_price")
            + F.col("completion_tokens") * F.col("completion_price")) / 1_000_000
    return experiments.select("experiment_id", "model_name").join(used, "experiment_id", "left") \
        .fillna(0, ["requests", "unmetered", *tokens]).join(prices, "model_name", "left") \
        .join(summary.select("experiment_id", "total_true_positives"), "experiment_id", "left") \
        .withColumn("cost", cost).select(
            "experiment_id", "model_name", "requests", "unmetered", *tokens, "cost",
            F.when(F.col("total_true_positives") > 0, F.col("cost") / F.col("total_true_positives"))
            .alias("cost_per_match"))


def cascade_route(log: DataFrame, codes: DataFrame, first: str, second: str) -> DataFrame:
    """Each group that ``first`` was asked about, whether it must be asked again
    of ``second`` because it got no code, and whether that gave one."""
    key = ["patient_id", "batch_group_range"]

    def coded(experiment_id: str, name: str) -> DataFrame:
        return codes.where(F.col("experiment_id") == experiment_id).select(*key).distinct().withColumn(name, F.lit(True))

    asked = log.where(F.col("experiment_id") == first).select(
        F.col("member_id").alias("patient_id"), "batch_group_range").distinct()
    escalated = F.col("by_first").isNull()
    return asked.join(coded(first, "by_first"), key, "left").join(coded(second, "by_second"), key, "left").select(
        *key, escalated.alias("escalated"), (escalated & F.col("by_second").isNotNull()).alias("rescued"))


def on_route(rows: DataFrame, route: DataFrame, first: str, second: str) -> DataFrame:
    """Rows of ``first``, and those of ``second`` for escalated groups."""
    return rows.join(route, ["patient_id", "batch_group_range"]).where(
        (F.col("experiment_id") == first) | F.col("escalated") & (F.col("experiment_id") == second))


def cascade_cost(requests: DataFrame, prices: DataFrame, experiments: DataFrame, first: str, second: str) -> DataFrame:
    """One row with the cost of metered ``requests``, each at its own model's
    prices; NULL when either model has none."""
    used = requests.groupBy("experiment_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("prompt_tokens", "completion_tokens")])
    models = sorted({first, second})
    priced = experiments.where(F.col("experiment_id").isin(models)).select("experiment_id", "model_name") \
        .join(prices, "model_name").join(used, "experiment_id", "left") \
        .fillna(0, ["prompt_tokens", "completion_tokens"])
    cost = F.sum(F.col("prompt_tokens") * F.col("prompt_price")
                 + F.col("completion_tokens") * F.col("completion_price")) / 1_000_000
    return priced.agg(F.when(F.count(F.lit(1)) == len(models), cost).alias("cost"))


def response_times(log: DataFrame, usage: DataFrame) -> DataFrame:
    """Exact percentiles of request durations per experiment and outcome.

    Requests are first counted per millisecond value, so the running count that
    finds the percentiles sees at most one row per value up to the time limit.
    """
    key = ["experiment_id", "status"]
    values = metered(log, usage, *key).groupBy(*key, "response_ms").agg(F.count(F.lit(1)).alias("n"))
    ms, timed = F.col("response_ms"), F.when(F.col("response_ms").isNotNull(), F.col("n"))
    group = Window.partitionBy(*key)
    ranked = values.withColumn("timed", F.coalesce(F.sum(timed).over(group), F.lit(0).cast("long"))) \
        .withColumn("up_to", F.sum(timed).over(group.orderBy("response_ms").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)))
    return ranked.groupBy(*key).agg(
        F.sum("n").alias("requests"), F.max("timed").alias("timed"),
        *[F.min(F.when(100 * F.col("up_to") >= p * F.col("timed"), ms)).alias(f"p{p}_ms")
          for p in (50, 95, 99)],
        F.max(ms).alias("max_ms"), F.sum(ms * F.col("n")).alias("total_ms"))


def written_and_inferred_codes(matches: DataFrame, batches: DataFrame, experiments: DataFrame) -> DataFrame:
    """Precision and recall apart for codes that the patient's text spells out
    before the experiment ran, and for all others."""
    spelled = derived_fence(batches.select(
        F.col("member_id").alias("patient_id"), "ingested_at", explicit_codes(F.col("batched_events")).alias("codes")))
    first = spelled.select("patient_id", "ingested_at", F.explode("codes").alias("code")) \
        .groupBy("patient_id", "code").agg(F.min("ingested_at").alias("first_seen"))
    pairs = matches.join(experiments.select("experiment_id", "created_at"), "experiment_id").select(
        "experiment_id", "created_at", "patient_id", "extracted_codes_array", _expected().alias("expected"),
        F.explode(F.array_union("extracted_codes_array", _expected())).alias("code")).select(
        "experiment_id", "created_at", "patient_id", "code",
        F.array_contains("extracted_codes_array", F.col("code")).alias("in_extracted"),
        F.array_contains("expected", F.col("code")).alias("in_expected"))
    known = pairs.join(first, ["patient_id", "code"], "left").withColumn(
        "written", F.coalesce(F.col("first_seen") < F.col("created_at"), F.lit(False)))

    def counts(kind: str, test: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.count_if(test & F.col("in_extracted")).alias("extracted"),
            F.count_if(test & F.col("in_expected")).alias("expected"),
            F.count_if(test & F.col("in_extracted") & F.col("in_expected")).alias("correct"))

    both = known.groupBy("experiment_id").agg(F.array(
        counts("written", F.col("written")), counts("inferred", ~F.col("written"))).alias("kinds"))
    return both.select("experiment_id", F.inline("kinds")).select(
        "*", F.try_divide("correct", "extracted").alias("precision"),
        F.try_divide("correct", "expected").alias("recall"))


def evidence_dates(codes: DataFrame, groups: DataFrame) -> DataFrame:
    """Every cited evidence item beside the dates of the text that was sent.

    ``codes`` needs ``evidence_json``; ``groups`` are request groups.
    """
    key = ["experiment_id", "patient_id", "batch_group_range"]
    items = codes.select(*key, "icd10_code_normalized", "code_index", F.try_variant_get(
        F.try_parse_json("evidence_json"), "$", "array<variant>").alias("items")).select(
        *key, "icd10_code_normalized", "code_index", F.posexplode("items").alias("at", "item"))
    cited = items.select(
        *key, "icd10_code_normalized", "code_index", F.col("at").cast("long").alias("evidence_index"),
        variant_string(F.col("item"), "$.evidence_id").alias("evidence_id"),
        evidence_date(F.col("item")).alias("evidence_date"))
    sent = groups.groupBy(*key).agg(F.min("min_date").alias("min_date"), F.max("max_date").alias("max_date"))
    day = F.col("evidence_date")
    return cited.join(sent, key, "left").withColumn("within_dates", F.when(
        day.isNotNull() & F.col("min_date").isNotNull() & F.col("max_date").isNotNull(),
        day.between(F.col("min_date"), F.col("max_date")))).select(
        *key, "icd10_code_normalized", "code_index", "evidence_index", "evidence_id", "evidence_date",
        "min_date", "max_date", "within_dates")


def review_sheet(matches: DataFrame, codes: DataFrame) -> DataFrame:
    """Matched, extra and missed codes per patient of one experiment, with the
    mentions and evidence behind them."""
    listed = matches.select("patient_id", F.explode(F.array_union("extracted_codes_array", _expected())).alias("code"),
                            "extracted_codes_array", _expected().alias("expected"))
    found = listed.groupBy("patient_id", "code").agg(
        F.bool_or(F.array_contains("extracted_codes_array", F.col("code"))).alias("extracted"),
        F.bool_or(F.array_contains("expected", F.col("code"))).alias("expected"))
    mentions = codes.groupBy("patient_id", F.col("icd10_code_normalized").alias("code")).agg(
        F.count(F.lit(1)).alias("mentions"), F.sum("evidence_count").alias("evidence_items"))
    outcome = F.when(~F.col("expected"), "extra").when(F.col("extracted"), "match").otherwise("missed")
    return found.join(mentions, ["patient_id", "code"], "left").select(
        "patient_id", "code", outcome.alias("outcome"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("mentions", "evidence_items")])
