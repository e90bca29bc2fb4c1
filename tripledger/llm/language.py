"""Bayesian language identification that combines four kinds of evidence.

* The text, scored by ``letter_model``. It dominates unless it is short, mixed-language or missing.
* The language declared in the markup, which is usually correct but often left at a template's default.
* The domain suffix, if it belongs to a country with a dominant language.
* A prior from other documents on the same host. Hosts with few documents back off to the domain, then the suffix,
  then the whole corpus. Each document votes for its most likely language, and its prior excludes its own vote.

The text is never shuffled: votes are aggregated by group, and the priors are joined to a narrow evidence table.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.columns import column, json_literal
from tripledger.llm.letter_model import (
    UNKNOWN_LANGUAGE,
    LetterModel,
    parse_language_code,
)
from tripledger.llm.tasks import broadcast_if_small, batched_udf, to_valid_text
from tripledger.operators.hot_keys import join_lookup
from tripledger.scratch import materialize

# Country-code TLDs under which most pages are in one language.
SUFFIXES_BY_LANGUAGE = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"

# Matches the registered domain, including its suffix, which has two parts in some countries.
_DOMAIN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"

_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*?(?:content-language|og:locale)["'\s])[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
)

_DOMAIN_LEVELS = ("suffix", "domain", "host")


class EvidenceColumns(NamedTuple):
    """Input column names for each kind of evidence. An address is a URL, a host or any source name."""

    text: str = "text"
    declared: str | None = None
    address: str | None = None

    def values(self) -> list[Column]:
        """Return the three columns as strings, using an empty string for missing evidence."""
        return [
            (to_valid_text(name) if name else F.lit("")).alias(kind)
            for kind, name in self._asdict().items()
        ]


@dataclass(frozen=True)
class FusionConfig:
    """Weights used to combine the different kinds of evidence."""

    declared_odds: float = 20.0
    """Likelihood ratio of a language being declared by pages in that language versus pages in another."""
    suffix_odds: float = 5.0
    """The equivalent likelihood ratio for a country-code TLD."""
    suffixes: Mapping[str, str] = field(default_factory=SUFFIXES_BY_LANGUAGE.copy)
    prior_strength: float = 10.0
    """Pseudo-count, in votes, given to the parent level at each level of the hierarchy."""


def extract_declared_language(html: Column) -> Column:
    """Extract the language declared on the root element, falling back to a meta element; null if there is none."""
    return F.coalesce(
        *(
            parse_language_code(F.regexp_extract(html, pattern, 1))
            for pattern in _LANGUAGE_DECLARATION_PATTERNS
        )
    )


def identify_languages(
    docs: DataFrame,
    model: LetterModel,
    evidence: EvidenceColumns = EvidenceColumns(),
    config: FusionConfig = FusionConfig(),
    *,
    languages: Collection[str] | None = None,
    min_confidence: float = 0.65,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the id, ``language``, posterior ``confidence``, ``text_language`` and ``kept`` for each input row.

    ``text_language`` is the prediction from the text alone, or null if it has no letters. Text that matches none of
    the model's languages is ``und``. A row is kept if it has letters, is in one of ``languages`` (by default any known
    language) and meets ``min_confidence``. Null or empty evidence favours no language. Ties are broken
    alphabetically. Ids may be null or duplicated, and each duplicate row counts towards the priors.
    """
    predictions_df = _predict_languages(
        docs, column(id_column), model, evidence, config
    )
    is_kept = _is_kept(languages, min_confidence).alias("kept")
    return predictions_df.select(
        F.col("row").alias(id_column),
        "language",
        "confidence",
        "text_language",
        is_kept,
    )


def filter_by_language(
    docs: DataFrame,
    model: LetterModel,
    evidence: EvidenceColumns = EvidenceColumns(),
    config: FusionConfig = FusionConfig(),
    *,
    languages: Collection[str] | None = None,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Return the rows that ``identify_languages`` marks as kept, with all their original columns."""
    # Identical evidence yields identical predictions, so its hash can be the anti-join key regardless of ids.
    evidence_hash = F.struct(
        *(
            F.xxhash64(F.lit(seed), *evidence.values()).alias(f"half{seed}")
            for seed in range(2)
        )
    )
    predictions_df = _predict_languages(docs, evidence_hash, model, evidence, config)
    rejected_df = materialize(
        predictions_df.filter(~_is_kept(languages, min_confidence))
        .select("row")
        .distinct()
    )
    keyed_df = docs.select(evidence_hash.alias("row"), F.struct("*").alias("columns"))
    return keyed_df.join(broadcast_if_small(rejected_df), "row", "left_anti").select(
        "columns.*"
    )


def _is_kept(languages: Collection[str] | None, min_confidence: float) -> Column:
    is_allowed = (
        F.col("language") != UNKNOWN_LANGUAGE
        if languages is None
        else F.col("language").isin(list(languages))
    )
    return (
        is_allowed
        & F.col("text_language").isNotNull()
        & (F.col("confidence") >= min_confidence)
    )


def _predict_languages(
    docs: DataFrame,
    row_key: Column,
    model: LetterModel,
    evidence: EvidenceColumns,
    config: FusionConfig,
) -> DataFrame:
    labels = json_literal(model.languages, "array<string>")
    language_by_suffix = {
        suffix: language
        for language, suffixes in config.suffixes.items()
        for suffix in suffixes.split()
    }
    suffix_language = F.try_element_at(
        json_literal(language_by_suffix, "map<string, string>"), F.col("suffix")
    )

    def log_posterior(language: Column, index: Column) -> Column:
        declared_odds = F.when(
            language == F.col("declared"), config.declared_odds
        ).otherwise(1.0)
        suffix_odds = F.when(language == suffix_language, config.suffix_odds).otherwise(
            1.0
        )
        prior = _smoothed_prior(language, len(model.languages), config.prior_strength)
        return F.col("likelihoods")[index] + F.log(declared_odds * suffix_odds * prior)

    evidence_df = materialize(
        _extract_evidence(docs.select(row_key.alias("row"), *evidence.values()), model)
    )
    scored_df = _with_vote_counts(evidence_df).select(
        "row", "text_language", F.transform(labels, log_posterior).alias("scores")
    )
    max_score_df = scored_df.withColumn("best", F.array_max("scores"))
    normaliser = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - F.col("best"))
    )
    prediction_columns = _argmax_label(labels, "scores").alias("language"), (
        1 / normaliser
    ).alias("confidence")
    return max_score_df.select("row", "text_language", *prediction_columns)


def _argmax_label(labels: Column, scores_column: str) -> Column:
    return F.element_at(
        labels, F.array_position(scores_column, F.array_max(scores_column)).cast("int")
    )


def _extract_evidence(df: DataFrame, model: LetterModel) -> DataFrame:
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    likelihoods_udf = batched_udf(
        df.sparkSession,
        lambda texts: broadcast_model.value.log_likelihoods(texts),
        "array<double>",
    )
    host = F.rtrim(F.regexp_extract(F.lower("address"), _HOST, 1), F.lit("."))
    scored_df = df.select(
        "row",
        parse_language_code(F.col("declared")).alias("declared"),
        host.alias("host"),
        F.col("text").rlike(r"\p{L}").alias("has_letters"),
        likelihoods_udf("text").alias("likelihoods"),
    )
    text_language = F.when(
        F.col("has_letters"),
        _argmax_label(json_literal(model.languages, "array<string>"), "likelihoods"),
    )
    parent_levels = {
        "domain": F.regexp_extract("host", _DOMAIN, 1),
        "suffix": F.regexp_extract("host", r"\.([^.]+)$", 1),
    }
    return scored_df.withColumns(
        {"text_language": text_language, **parent_levels}
    ).drop("has_letters")


def _with_vote_counts(evidence_df: DataFrame) -> DataFrame:
    """Add per-language vote counts for the corpus and, where present, each row's suffix, domain and host."""
    votes_df = materialize(
        evidence_df.groupBy(*_DOMAIN_LEVELS, "text_language").count()
    )

    def aggregate_votes(level: str, *keys: str) -> DataFrame:
        valid_df = votes_df.filter(
            " AND ".join(
                ["text_language IS NOT NULL", *(f"{name} != ''" for name in keys)]
            )
        )
        totals_df = valid_df.groupBy(*keys, "text_language").agg(
            F.sum("count").alias("votes")
        )
        votes_by_language = F.map_from_entries(
            F.collect_list(F.struct("text_language", "votes"))
        )
        return totals_df.groupBy(*keys).agg(
            votes_by_language.alias(f"{level}_votes"),
            F.sum("votes").alias(f"{level}_total"),
        )

    hosts_df = votes_df.select(*_DOMAIN_LEVELS).distinct()
    for level in reversed(_DOMAIN_LEVELS):
        hosts_df = hosts_df.join(aggregate_votes(level, level), level, "left")
    corpus_stats = aggregate_votes("corpus").first()
    joined_df = join_lookup(
        evidence_df, materialize(hosts_df.drop("suffix", "domain")), ["host"], "left"
    )
    votes_by_language = json_literal(corpus_stats.corpus_votes, "map<string, long>")
    return joined_df.withColumns(
        {
            "corpus_votes": votes_by_language,
            "corpus_total": F.lit(corpus_stats.corpus_total).cast("long"),
        }
    )


def _smoothed_prior(language: Column, n_languages: int, strength: float) -> Column:
    """Return the language's leave-one-out vote share, smoothed at each level towards the parent level."""
    own_vote = F.col("text_language").eqNullSafe(language).cast("int")
    has_voted = F.col("text_language").isNotNull()
    prior = F.lit(1 / n_languages)
    for level in ("corpus", *_DOMAIN_LEVELS):
        votes = F.coalesce(
            F.try_element_at(f"{level}_votes", language) - own_vote, F.lit(0)
        )
        total = F.coalesce(F.col(f"{level}_total") - has_voted.cast("int"), F.lit(0))
        prior = (votes + strength * prior) / (total + strength)
    return prior
