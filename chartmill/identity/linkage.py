"""Fellegi-Sunter (1969) probabilistic linkage for registrations with no shared ID documents.

A profile is one version of a person's name, birth date and address. Profiles are compared field
by field. Each outcome is weighted by the log ratio of its rate among matches (the m-probability,
estimated from ID document links) to its rate among non-matches (the u-probability, estimated from
random pairs). The field weights sum to the pair's match weight.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count_distinct,
    exists,
    greatest,
    inline,
    isnull,
    least,
    levenshtein,
    lit,
    log2,
    lower,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from chartmill.errors import ConfigurationError
from chartmill.functions.logic import flag
from chartmill.identity.papers import (
    ID_DOCUMENT_COLUMNS,
    link_by_id_document,
    get_id_documents,
)
from chartmill.models.entities import PATIENTS
from chartmill.operators.graph import connected_components
from chartmill.operators.joins import (
    lookup,
    salted_lookup,
    size_aware_lookup,
    tiled_join,
)
from chartmill.operators.similarity import MAX_EDITS, find_similar_texts
from chartmill.operators.tables import unpivot_cells, union_all
from chartmill.sources.extracts import Extracts, cleaned
from chartmill.sources.scratch import (
    checkpoint,
    checkpoint_and_measure,
    spill_to_parquet,
)

log = logging.getLogger(__name__)

FIELDS = ("first_name", "last_name", "born", "home")
OUTCOMES = ("same", "close", "different")

# Each rule is (exact-match columns, fuzzy-match column). Two profiles are compared if they satisfy
# any rule. The last two rules catch surname changes and birth date typos.
BLOCKING_RULES = (
    (("born",), "name"),
    (("born", "zip"), "name"),
    (("born", "home"), "name"),
    (("home",), "name"),
    (("zip",), "name"),
    (("born", "home"), "first_name"),
    (("name", "zip"), "born"),
)

# Prior outcome distribution for matches, expressed as pseudocounts of observed pairs. It only
# matters when very few registrations are linked by ID documents.
_MATCH_PSEUDOCOUNTS = {"same": 7.0, "close": 2.0, "different": 1.0}
_NON_MATCH_PSEUDOCOUNTS = dict.fromkeys(OUTCOMES, 0.5)
_RANDOM_PAIRS_PER_PERSON = 8

_FIELD_VALUE_KEY = ["field", "value"]

OutcomeRates = dict[tuple[str, str], float]


def build_profiles(registrations: DataFrame) -> DataFrame:
    """Build distinct ``profile`` structs from registrations with a non-null patient ID."""
    profile = struct(
        "patient_id",
        lower(concat("first_name", lit("\t"), "last_name")).alias("name"),
        lower("first_name").alias("first_name"),
        lower("last_name").alias("last_name"),
        col("birth_date").cast("string").alias("born"),
        lower("address").alias("home"),
        "zip",
    )
    return (
        registrations.dropna(subset="patient_id")
        .select(profile.alias("profile"))
        .distinct()
    )


def generate_candidate_pairs(
    profiles: DataFrame, weights: MatchWeights, min_weight: float
) -> DataFrame:
    """Generate the profile pairs (``a``, ``b``) that share a block and could reach ``min_weight``.

    Profiles with identical fields score the same against any other, so each is paired with one
    representative, and only that one goes through blocking. Large blocks use a tiled join.
    """
    profile = col("profile")

    def build_block_entry(block_columns: tuple[str, ...], fuzzy_column: str) -> Column:
        block_values = array(*(profile[column] for column in block_columns))
        block_key = xxhash64(
            lit(" ".join([*block_columns, fuzzy_column])), block_values
        )
        matching_columns = [
            column
            for column in (*FIELDS, "zip")
            if column.endswith((*block_columns, fuzzy_column))
        ]
        return struct(
            when(~exists(block_values, isnull), block_key).alias("block"),
            profile[fuzzy_column].alias("text"),
            lit(matching_columns).alias("alike"),
        )

    keyed_profiles = profiles.withColumn("fields", profile.dropFields("patient_id"))
    representatives = spill_to_parquet(
        keyed_profiles.groupBy("fields").agg(F.min(profile).alias("first"))
    )
    identical_pairs = salted_lookup(keyed_profiles, representatives, ["fields"]).select(
        "first", "profile"
    )

    block_entries = inline(
        array(*(build_block_entry(exact, fuzzy) for exact, fuzzy in BLOCKING_RULES))
    )
    blocked_profiles = (
        representatives.selectExpr("first AS profile")
        .select("profile", block_entries)
        .dropna()
    )
    exact_groups = blocked_profiles.groupBy("block", "text", "alike").agg(
        F.min(profile).alias("profile"), F.count("*").alias("n")
    )
    candidate_groups = weights.ceilings(exact_groups.where("n > 1")).where(
        col("ceiling") >= min_weight
    )
    fuzzy_matches = find_similar_texts(blocked_profiles, ["block"], "text").drop(
        "distance"
    )
    pairs = fuzzy_matches.union(candidate_groups.select("block", "text", "text"))
    for side in "ab":
        join_key = ["block", f"text_{side}"]
        pairs = tiled_join(
            blocked_profiles.drop("alike").toDF(side, *join_key), pairs, join_key
        )
    return (
        pairs.select("a", "b")
        .union(identical_pairs)
        .where(col("a.patient_id") != col("b.patient_id"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def compare_fields(pairs: DataFrame) -> DataFrame:
    """Compare each profile pair on every ``field`` that is non-null on both sides.

    Returns one row per pair and field, with the ``outcome`` and profile ``a``'s ``value``.
    """

    def compare_field(field: str) -> Column:
        a, b = col("a")[field], col("b")[field]
        if field == "home":
            is_close = col("a.zip") == col("b.zip")
        else:
            is_close = levenshtein(a, b, 1 if field == "born" else MAX_EDITS) >= 0
        outcome = when(a == b, "same").when(is_close, "close").when(a != b, "different")
        return struct(
            lit(field).alias("field"), outcome.alias("outcome"), a.alias("value")
        )

    return pairs.select("*", inline(array(*map(compare_field, FIELDS)))).dropna(
        subset="outcome"
    )


def estimate_outcome_rates(
    pairs: DataFrame, pseudocounts: dict[str, float]
) -> OutcomeRates:
    """Estimate the rate of each comparison outcome per field, smoothed with ``pseudocounts``."""
    observed_counts = (
        compare_fields(pairs).groupBy("field", "outcome").count().collect()
    )
    counts = Counter(
        {(field, outcome): count for field, outcome, count in observed_counts}
    )
    counts.update(
        {
            (field, outcome): pseudocounts[outcome]
            for field in FIELDS
            for outcome in OUTCOMES
        }
    )
    return {
        (f, o): count / sum(counts[f, x] for x in OUTCOMES)
        for (f, o), count in counts.items()
    }


@dataclass(frozen=True)
class MatchWeights:
    """Outcome rates for matches (m-probabilities) and non-matches (u-probabilities).

    Chance agreement depends on the value, so a term frequency adjustment uses each value's
    ``share`` of the population: a placeholder birth date is weak evidence, a rare surname strong.
    """

    matches: OutcomeRates
    strangers: OutcomeRates
    shares: DataFrame
    population: int

    @classmethod
    def learn(cls, profiles: DataFrame, known_links: DataFrame) -> MatchWeights:
        """Estimate the model parameters from profiles and known matching ID pairs."""
        patient_profiles, population = checkpoint_and_measure(
            profiles.groupBy(col("profile.patient_id").alias("patient_id")).agg(
                min_by("profile", xxhash64("profile")).alias("profile")
            ),
            greatest(F.count("*"), lit(1)),
        )
        known_pairs = known_links.toDF("id_a", "id_b").distinct()
        known_pairs = salted_lookup(
            known_pairs, patient_profiles.toDF("id_a", "a"), ["id_a"], "inner"
        )
        known_pairs = lookup(
            known_pairs, patient_profiles.toDF("id_b", "b"), ["id_b"], "inner"
        )
        field_values = unpivot_cells(
            profiles.select("profile.*"), FIELDS, ids=["patient_id"]
        )
        term_frequency = ((count_distinct("patient_id") - 1) / population).alias(
            "share"
        )
        return cls(
            matches=estimate_outcome_rates(known_pairs, _MATCH_PSEUDOCOUNTS),
            strangers=estimate_outcome_rates(
                _sample_random_pairs(patient_profiles, population),
                _NON_MATCH_PSEUDOCOUNTS,
            ),
            shares=spill_to_parquet(
                field_values.toDF("patient_id", *_FIELD_VALUE_KEY)
                .groupBy(*_FIELD_VALUE_KEY)
                .agg(term_frequency)
            ),
            population=population,
        )

    def weigh(self, pairs: DataFrame) -> DataFrame:
        """Compute each ID pair's ``match_weight`` in bits from its highest-scoring profile pair."""
        return (
            self._by_field(pairs)
            .groupBy("a", "b")
            .agg(F.round(F.sum("weight"), 6).alias("weight"))
            .groupBy(
                *(
                    col(f"{side}.patient_id").alias(f"patient_id_{side}")
                    for side in "ab"
                )
            )
            .agg(F.max("weight").alias("match_weight"))
        )

    def ceilings(self, exact_groups: DataFrame) -> DataFrame:
        """Compute an upper bound on the weight of profiles that agree only on ``alike`` columns.

        Profiles that agree on another column also share a narrower block, so a group with a
        placeholder name can be pruned without generating all of its pairs.
        """

        def max_mismatch_weight(field: str) -> Column:
            close_weight, different_weight = (
                math.log2(max(self.matches[field, o] / self.strangers[field, o], 1))
                for o in ("close", "different")
            )
            can_be_close = array_contains("alike", "zip") | (field != "home")
            max_weight = when(
                can_be_close, max(close_weight, different_weight)
            ).otherwise(different_weight)
            return flag(~array_contains("alike", field)) * max_weight

        mismatch_bound = sum(map(max_mismatch_weight, FIELDS))
        self_pairs = exact_groups.selectExpr(
            "block", "text", "alike", "profile AS a", "profile AS b"
        )
        return (
            self._by_field(self_pairs)
            .where(array_contains("alike", col("field")))
            .groupBy("block", "text", "alike")
            .agg((F.sum("weight") + mismatch_bound).alias("ceiling"))
        )

    def _by_field(self, pairs: DataFrame) -> DataFrame:
        u_probability = (
            when(col("outcome") == "same", greatest("share", lit(1 / self.population)))
            .when(
                col("outcome") == "close",
                greatest("share", _lookup_rate(self.strangers)),
            )
            .otherwise(_lookup_rate(self.strangers))
        )
        comparisons = salted_lookup(
            compare_fields(spill_to_parquet(pairs)), self.shares, _FIELD_VALUE_KEY
        )
        return comparisons.withColumn(
            "weight", log2(_lookup_rate(self.matches) / u_probability)
        )


def _sample_random_pairs(patient_profiles: DataFrame, population: int) -> DataFrame:
    """Sample a few pairs per patient by bucketing IDs with two different hashes and self-joining."""
    num_buckets = max(population // _RANDOM_PAIRS_PER_PERSON, 1)

    def assign_buckets(side: str) -> DataFrame:
        bucket = pmod(xxhash64("patient_id", lit(side)), num_buckets)
        return patient_profiles.select(bucket.alias("slot"), col("profile").alias(side))

    return (
        assign_buckets("a")
        .join(assign_buckets("b"), "slot")
        .where("a.patient_id != b.patient_id")
    )


def _lookup_rate(rates: OutcomeRates) -> Column:
    return coalesce(
        *(
            when((col("field") == field) & (col("outcome") == outcome), rate)
            for (field, outcome), rate in rates.items()
        )
    )


def estimate_prior_weight(scored_pairs: DataFrame, population: int) -> float:
    """Estimate the prior log2 odds that two random IDs match, using expectation-maximization."""
    histogram = scored_pairs.groupBy(F.round("match_weight", 1)).count().collect()
    expected_matches = sum(count for _, count in histogram)
    for _ in range(100):
        odds = _prior_odds(expected_matches, population)
        expected_matches = sum(
            count / (1 + 2**-weight / odds) for weight, count in histogram
        )
    return math.log2(odds)


def _prior_odds(expected_matches: float, population: int) -> float:
    """Compute prior match odds, capping matches at the ID count since most people register once."""
    return (min(expected_matches, population) + 0.5) / (math.comb(population, 2) + 1)


def link_registrations(
    registrations: DataFrame, known_links: DataFrame, min_probability: float
) -> DataFrame:
    """Return ID pairs meeting ``min_probability``, with ``match_weight`` and ``match_probability``."""
    if not 0 < min_probability < 1:
        raise ConfigurationError(
            "The least probability of a link must lie between 0 and 1."
        )
    profiles = checkpoint(build_profiles(registrations))
    weights = MatchWeights.learn(profiles, known_links)
    log.info("Learned %s", weights)
    max_prior_odds = _prior_odds(math.inf, weights.population)
    min_weight = math.log2(min_probability / (1 - min_probability) / max_prior_odds)
    scored_pairs = checkpoint(
        weights.weigh(generate_candidate_pairs(profiles, weights, min_weight))
    )
    non_match_odds = F.pow(
        2,
        -(
            col("match_weight")
            + estimate_prior_weight(scored_pairs, weights.population)
        ),
    )
    pair_probabilities = scored_pairs.withColumn(
        "match_probability", 1 / (1 + non_match_odds)
    )
    return pair_probabilities.where(col("match_probability") >= min_probability)


def filter_new_links(links: DataFrame, known_links: DataFrame) -> DataFrame:
    """Keep links between IDs not already connected by ``known_links``, and add ``master_id``."""
    clusters = connected_components(known_links)
    clustered_links = links
    for side in "ab":
        id_column = f"patient_id_{side}"
        cluster_column = f"cluster_{side}"
        clustered_links = size_aware_lookup(
            clustered_links, clusters.toDF(id_column, cluster_column), [id_column]
        )
        clustered_links = clustered_links.withColumn(
            cluster_column, coalesce(cluster_column, id_column)
        )
    new_links = checkpoint(clustered_links.where(col("cluster_a") != col("cluster_b")))
    merged_clusters = connected_components(new_links.select("cluster_a", "cluster_b"))
    keyed_links = new_links.withColumn("node", greatest("cluster_a", "cluster_b"))
    resolved_links = salted_lookup(keyed_links, merged_clusters, ["node"])
    return resolved_links.select(*links.columns, col("root").alias("master_id"))


def probabilistic_patient_linkage(
    spark: SparkSession, data_dir: str, *, min_probability: float = 0.5
) -> DataFrame:
    """Link registrations with no shared ID documents using name, birth date and address.

    Later versions in ``patient_updates`` are included to handle address and name changes.
    The links connect a person's IDs without enumerating every pair. ``master_id`` is the
    smallest ID reachable through probabilistic and ID document links combined.
    """
    extracts = Extracts(spark, data_dir)
    columns = ["patient_id", "first_name", "last_name", "birth_date", "address", "zip"]
    registrations = union_all(
        cleaned(extracts.raw(table), PATIENTS, columns)
        for table in ("patients", "patient_updates")
    )
    known_links = checkpoint(
        link_by_id_document(
            get_id_documents(
                extracts.cleaned(PATIENTS, "patient_id", *ID_DOCUMENT_COLUMNS)
            )
        )
    )
    return filter_new_links(
        link_registrations(registrations, known_links, min_probability), known_links
    )
