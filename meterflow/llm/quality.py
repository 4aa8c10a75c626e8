"""Quality filtering: two fixed rules, followed by robust multivariate outlier detection per language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.documents import WORD, text_or_empty, words
from meterflow.llm.expressions import let, index_array
from meterflow.llm.lookups import look_up
from meterflow.llm.robust import chi_square_quantile, fit_mcd, with_mahalanobis_distance
from meterflow.llm.runtime import working_space
from meterflow.sources.files import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_non_letters",
)


def text_statistics(text: Column) -> Column:
    """Return a struct of the :data:`STATISTICS` for a non-null text.

    ``word_chars`` counts the code points in words, ``n_symbols`` those in ``#*$%&|<>`` and ``n_non_letters`` those
    that are neither letters nor combining marks. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by 8-grams that occur more than once.
    """

    def build_stats(all_words: Column, lines: Column) -> Column:
        counts = (
            F.size(all_words),
            F.length(F.array_join(all_words, "")),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            F.size(lines) - F.size(F.array_distinct(lines)),
            let(
                F.transform(all_words, lambda word: F.xxhash64(word)),
                _count_repeated_words,
            ),
            F.size(lines),
            F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        )
        return F.struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(STATISTICS, counts, strict=True)
            )
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        words(text),
        lambda all_words: let(
            non_blank_lines, lambda lines: build_stats(all_words, lines)
        ),
    )


def evaluate_quality(
    docs: DataFrame,
    *,
    false_positive_rate: float = 1e-6,
    support: float = 0.75,
    min_group: int = 100
) -> DataFrame:
    """Return ``doc_id``, the :data:`STATISTICS`, ``base_failed``, ``kept`` and ``distance`` for each row.

    A document fails the base rules if it has fewer than 20 words, or more than 30% of them are in repeated n-grams.
    The rest are compared with the minimum covariance determinant (MCD) estimate for their language and source, fitted
    on the most concentrated ``support`` fraction. They are kept unless their Mahalanobis ``distance`` exceeds the
    threshold that would reject ``false_positive_rate`` of normally distributed documents. Groups with fewer than
    ``min_group`` documents fall back to the language, then to the whole corpus. If the corpus is also too small, only
    the base rules apply.

    Texts are read once and never shuffled. Null and empty texts have no words and fail; their distance is null.
    A null language or source forms its own group. Every row is evaluated and counted, including duplicates and rows
    with null ids. Other columns are ignored. Empty input returns an empty result.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    features, min_scales = zip(*_build_features(), strict=True)
    threshold = chi_square_quantile(1 - false_positive_rate, len(min_scales))
    # Group keys in fallback order, from the most specific to the whole corpus.
    groups = [
        F.to_json(F.array(*keys).cast("array<string>"))
        for keys in (["lang", "source"], ["lang"], [])
    ]

    with working_space(docs.sparkSession) as persist:
        stats = docs.select(
            "doc_id",
            F.array(*groups).alias("groups"),
            text_statistics(text_or_empty()).alias("of"),
        )
        stats = materialize(stats.select("doc_id", "groups", "of.*")).withColumn(
            "base_failed", failed
        )
        passed = stats.filter(~F.col("base_failed")).withColumn("x", F.array(*features))

        memberships = passed.select("doc_id", F.explode("groups").alias("group"), "x")
        eligible = materialize(
            memberships.groupBy("group")
            .count()
            .filter(F.col("count") >= min_group)
            .select("group")
        )
        points = look_up(memberships, eligible, "group", "left_semi", spread=["doc_id"])
        estimates = fit_mcd(points, min_scales, support=support)

        keyed = stats.withColumn("group", F.col("groups")[0])
        for level in range(1, len(groups)):
            keyed = look_up(
                keyed,
                eligible.withColumn("fitted", F.col("group")),
                "group",
                "left",
                spread=["doc_id"],
            )
            keyed = keyed.withColumn(
                "group", F.coalesce("fitted", F.col("groups")[level])
            ).drop("fitted")
        keyed = keyed.withColumn("x", F.when(~F.col("base_failed"), F.array(*features)))
        scored = with_mahalanobis_distance(keyed, estimates, len(min_scales))
        return persist(
            scored.select(
                "doc_id",
                *STATISTICS,
                "base_failed",
                (
                    ~F.col("base_failed")
                    & F.coalesce(F.col("squared_distance") <= threshold, F.lit(True))
                ).alias("kept"),
                F.sqrt("squared_distance").alias("distance"),
            )
        )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by repeated n-grams, given 64-bit word hashes. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_words = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_words, F.lit(0), lambda acc, count: acc + count)

    def count_repeats(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        n_repeated = let(
            let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_repeated
        ).otherwise(0)

    starts = index_array(F.size(hashes) - REPEAT_WINDOW + 1)
    return let(
        F.transform(
            starts, lambda i: F.xxhash64(*(hashes[i + j] for j in range(REPEAT_WINDOW)))
        ),
        count_repeats,
    )


def _build_features() -> list[tuple[Column, float]]:
    """Return the statistics transformed to be closer to normal, each paired with its minimum meaningful scale."""

    def arcsine_transform(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(F.col(numerator) / F.col(denominator)))

    return [
        (F.log("n_words"), 0.5),
        (F.log(F.col("word_chars") / F.col("n_words")), 0.05),
        (arcsine_transform("n_symbols", "word_chars"), 0.03),
        (arcsine_transform("n_non_letters", "word_chars"), 0.05),
        (arcsine_transform("n_dup_lines", "n_lines"), 0.15),
        (arcsine_transform("n_repeat_words", "n_words"), 0.15),
    ]
