"""Quality filters with cutoffs calibrated per stratum to bound the false rejection rate. Uses no Python UDFs.

Each rule has a range of cutoffs from lenient to strict, indexed by a strictness *level* shared by all rules. A level is
certified for a stratum by an exact binomial test on the number of labelled good documents rejected by any rule. The
significance level is split across strata (Bonferroni correction). Within a stratum, levels use fixed-sequence testing,
which needs no further correction because a stricter level never rejects fewer documents (Angelopoulos et al., "Learn
then test", 2021). Strata with too few labels for the test are pooled and tested together.
"""

from collections.abc import Sequence
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.llm.columns import (
    WORD_PATTERN,
    unique_column_name,
    let,
    text_or_empty,
    expand_struct,
)
from hearthlog.plans.joins import Lookup
from hearthlog.session import materialize_to_parquet

LEVELS = 32
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_REPEAT_WINDOW_SIZE = 5
# Stratum keys are JSON arrays, so this value cannot collide with one.
_POOLED_STRATUM = "pool"


class QualityRule(NamedTuple):
    """Rejects a document if ``signal``, a SQL expression over ``add_text_metrics`` columns, exceeds the cutoff."""

    name: str
    signal: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Interpolate the cutoff for a level from 1 to ``LEVELS``. Return null for level 0."""
        return F.when(
            level > 0,
            self.lenient + (self.strict - self.lenient) * (level - 1) / (LEVELS - 1),
        )


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 1.0, 0.02),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.8, 0.1),
    QualityRule("exclamations", "try_divide(n_exclamations, n_words)", 1.5, 0.05),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 40.0, 9.0),
    QualityRule("short_words", "try_divide(n_words, word_chars)", 0.9, 0.35),
)


def add_text_metrics(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add the metrics used by the rules. Words are split on ASCII whitespace; all counts are 0 for null or empty text.

    - ``n_words`` and ``word_chars``: the word count and total word length in code points.
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals`` and ``n_exclamations``.
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    - ``base_failed``: fewer than 10 words, or more than 20% in repeated 5-grams. Applies regardless of calibration.
    """
    content = text_or_empty(text)
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(content, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(content, F.lit(r"\p{Lu}")),
            "n_exclamations": F.octet_length(content)
            - F.octet_length(F.replace(content, F.lit("!"))),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in metrics.items())
        )

    all_words = F.regexp_extract_all(content, F.lit(WORD_PATTERN), 0)
    metrics_df = expand_struct(
        docs,
        let(
            all_words,
            lambda words: let(lines, lambda lines: build_metrics(words, lines)),
        ),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    holdout_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    stratum: str = "lang",
    label: str = "quality",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate cutoffs on labelled ``add_text_metrics`` output, which must be a random sample of each stratum.

    With probability ``confidence``, the combined rules reject at most ``max_false_rejection`` of the good documents
    that pass the base rules, in every stratum. The guarantee holds for all certified levels simultaneously, so the
    level with the fewest misclassified rows is selected. Ties are broken by taking the median level.

    Strata with too few good rows to certify a level, even with zero rejections, are pooled and share their cutoffs.
    The guarantee then holds for the pool as a whole, weighted by its labelled rows, and not for individual strata. If
    no level can be certified (e.g. the pool is still too small), the fallback is level 0, which rejects nothing.

    Labels are 1 or true for good and 0 or false for bad; rows with a null label are ignored. Null is treated as its
    own stratum, and duplicate rows are each counted.

    Returns:
        One row per ``stratum`` with its ``level``, the ``cutoffs`` by rule, the label counts (``n_good``, ``n_bad``),
        the rejection counts at that level (``good_rejected``, ``bad_rejected``), and the test's ``p_value``. For a
        ``pooled`` stratum, these values describe the whole pool.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1."
        )
    if any(rule.strict > rule.lenient for rule in rules):
        raise ValueError("A rule's strict cutoff must not lie above its lenient one.")
    levels = F.sequence(F.lit(0), F.lit(LEVELS))
    passed_levels = F.filter(
        levels,
        lambda level: F.size(
            _violated_rules(rules, [rule.cutoff(level) for rule in rules])
        )
        == 0,
    )
    is_good = F.col(label).cast("boolean")
    labelled_df = holdout_df.filter(~F.col("base_failed") & is_good.isNotNull()).select(
        F.col(stratum).cast("string").alias("stratum"),
        F.size(passed_levels).alias("fails_from"),
        is_good.alias("is_good"),
    )
    histogram_df = materialize_to_parquet(
        labelled_df.groupBy("stratum", "fails_from", "is_good").count()
    )

    def count_where(condition: str, name: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("count")).otherwise(0)).alias(name)

    # Pooling depends only on label counts, not on the signals, so it does not bias the test.
    sizes_df = histogram_df.groupBy("stratum").agg(count_where("is_good", "n_good"))
    is_undersized = F.pow(1 - max_false_rejection, "n_good") > (1 - confidence) / max(
        sizes_df.count(), 1
    )
    strata_df = materialize_to_parquet(
        sizes_df.select(
            "stratum",
            F.when(is_undersized, _POOLED_STRATUM)
            .otherwise(_stratum_key("stratum"))
            .alias("group"),
        )
    )
    n_groups = strata_df.select("group").distinct().count()
    grouped_df = histogram_df.join(
        strata_df, histogram_df["stratum"].eqNullSafe(strata_df["stratum"])
    )

    level_counts = grouped_df.withColumn("level", F.explode(levels)).groupBy(
        "group", "level"
    )
    level_counts = level_counts.agg(
        count_where("is_good", "n_good"),
        count_where("NOT is_good", "n_bad"),
        count_where("is_good AND fails_from <= level", "good_rejected"),
        count_where("NOT is_good AND fails_from <= level", "bad_rejected"),
    )
    # At or above the expected rejection count the p-value is at least 0.5, so skip computing the CDF.
    cannot_certify = F.col("good_rejected") >= max_false_rejection * F.col("n_good")
    tail_probability = binomial_cdf(
        F.col("good_rejected"), F.col("n_good"), max_false_rejection
    )
    tested_df = level_counts.withColumn(
        "p_value",
        F.when(F.col("level") == 0, 0.0)
        .when(cannot_certify, 1.0)
        .otherwise(tail_probability),
    )
    certified_df = tested_df.filter(
        F.col("p_value") <= (1 - confidence) / max(n_groups, 1)
    )

    group_window = Window.partitionBy("group")
    ranked_df = certified_df.withColumn(
        "rank",
        F.rank().over(group_window.orderBy(F.expr("good_rejected - bad_rejected"))),
    )
    is_middle = F.row_number().over(group_window.orderBy("level")) == F.ceil(
        F.count("*").over(group_window) / 2
    )
    selected_df = (
        ranked_df.filter("rank = 1")
        .withColumn("is_middle", is_middle)
        .filter("is_middle")
        .drop("rank", "is_middle")
    )
    cutoff_map_args = (
        arg for rule in rules for arg in (F.lit(rule.name), rule.cutoff(F.col("level")))
    )
    selected_df = selected_df.withColumns(
        {
            "cutoffs": F.create_map(*cutoff_map_args),
            "pooled": F.col("group") == _POOLED_STRATUM,
        }
    )
    return materialize_to_parquet(strata_df.join(selected_df, "group").drop("group"))


def apply_cutoffs(
    metrics_df: DataFrame,
    cutoffs_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    stratum: str = "lang",
) -> DataFrame:
    """Add ``broken_rules`` and the ``kept`` flag to the output of ``add_text_metrics``.

    A signal equal to its cutoff passes. Rows in a stratum without cutoffs are checked against the base rules only.
    """
    join_key = unique_column_name()
    cutoffs_col = unique_column_name()
    lookup = Lookup(
        cutoffs_df.select(
            _stratum_key("stratum").alias(join_key), F.col("cutoffs").alias(cutoffs_col)
        ),
        join_key,
    )
    packed_df = metrics_df.select(
        _stratum_key(stratum).alias(join_key), F.struct("*").alias("row")
    )
    joined_df = lookup.join(
        packed_df, "left", spread_by=["row.n_words", "row.word_chars"]
    ).select("row.*", cutoffs_col)
    evaluated_df = joined_df.withColumn(
        "broken_rules",
        _violated_rules(rules, [F.col(cutoffs_col)[rule.name] for rule in rules]),
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    ).drop(cutoffs_col)


def evaluate_quality(
    metrics_df: DataFrame,
    labels_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    doc_id: str = "doc_id",
    stratum: str = "lang",
    label: str = "quality",
    **calibration_options: float,
) -> DataFrame:
    """Calibrate cutoffs on the ``add_text_metrics`` rows labelled in ``labels_df``, then apply them to all rows.

    The input is materialized first so that metrics are computed once; drop the text column beforehand if it is not
    needed. If an id has conflicting labels, good takes precedence. Null ids never match a label.
    ``calibration_options`` are forwarded to ``calibrate_cutoffs``.
    """
    metrics_df = materialize_to_parquet(metrics_df)
    label_col = unique_column_name()
    doc_labels_df = labels_df.groupBy(doc_id).agg(
        F.max(F.col(label).cast("boolean")).alias(label_col)
    )
    cutoffs_df = calibrate_cutoffs(
        metrics_df.join(doc_labels_df, doc_id),
        rules,
        stratum=stratum,
        label=label_col,
        **calibration_options,
    )
    return apply_cutoffs(metrics_df, cutoffs_df, rules, stratum=stratum)


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Return the exact probability of at most ``k`` successes in ``n`` trials, using log space to avoid underflow."""

    def add_term(acc: Column, i: Column) -> Column:
        log_term = acc["term"] + F.log((n - i + 1) / i) + log(p / (1 - p))
        log_total = F.greatest(log_term, acc["total"]) + F.log1p(
            F.exp(-F.abs(log_term - acc["total"]))
        )
        return F.when(i == 0, acc).otherwise(
            F.struct(log_term.alias("term"), log_total.alias("total"))
        )

    log_p_zero = n * log(1 - p)
    initial = F.struct(log_p_zero.alias("term"), log_p_zero.alias("total"))
    return F.exp(F.aggregate(F.sequence(F.lit(0), k), initial, add_term)["total"])


def _stratum_key(stratum: str) -> Column:
    return F.to_json(F.array(F.col(stratum).cast("string")))


def _violated_rules(rules: Sequence[QualityRule], cutoffs: Sequence[Column]) -> Column:
    names = (
        F.when(F.expr(rule.signal) > cutoff, rule.name)
        for rule, cutoff in zip(rules, cutoffs)
    )
    return F.array_compact(F.array(*names))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. A hash check lets most texts skip the sort and exact string comparison."""
    n_ngrams = F.size(words) - _REPEAT_WINDOW_SIZE + 1
    starts = F.sequence(F.lit(0), n_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_REPEAT_WINDOW_SIZE)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        new_word_counts = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(_REPEAT_WINDOW_SIZE)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, n: acc + n)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        ),
    )
    exact_count = let(
        let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(exact_count)
    )
