"""Code lists, weights and thresholds for the clinical measures.

Two rule sets ship with the package: ``DETAIL`` for the four clinical tables and ``MART`` for the
patient mart. Their code lists are examples and are not clinically validated. Sites can override
them with ``dataclasses.replace`` or ``RuleSet.updated``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from datetime import date
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower

from chartmill.errors import ConfigurationError
from chartmill.functions.logic import any_of, null_as_false
from chartmill.functions.temporal import subtract_years

# Snapshot date of the extracts. Jobs use it as the default as-of date for ages and screening gaps,
# so reruns are reproducible.
EXTRACT_DATE = date(2025, 8, 6)


@dataclass(frozen=True)
class Concept:
    """A clinical concept, matched by an exact code or by a keyword in a description."""

    codes: tuple[str, ...] = ()
    keywords: tuple[str, ...] = ()

    def matches_code(self, code_col: str) -> Column:
        """Whether ``code_col`` holds a listed code. Matching is case- and whitespace-sensitive."""
        return (
            null_as_false(col(code_col).isin(*self.codes)) if self.codes else lit(False)
        )

    def matches(self, code_col: str, description_col: str) -> Column:
        """Whether a row has a listed code or a case-insensitive keyword match. Never null."""
        text = lower(description_col)
        has_keyword = any_of(
            text.contains(keyword.lower()) for keyword in self.keywords
        )
        return self.matches_code(code_col) | null_as_false(has_keyword)

    def is_reason(self) -> Column:
        """Whether the concept is the reason for an encounter."""
        return self.matches("reason_code", "reason_description")

    def is_observed(self) -> Column:
        """Whether an observation's code or description matches the concept."""
        return self.matches("observation_code", "observation_description")


@dataclass(frozen=True)
class Screening:
    """A screening test due every ``years`` years, for all patients or for one ``gender``."""

    name: str
    concept: Concept
    years: int
    gender: str | None = None

    def applies_to(self, gender: Column) -> Column:
        """Whether a patient of this gender (exact match) is eligible for the screening."""
        return (
            lit(True) if self.gender is None else null_as_false(gender == self.gender)
        )

    def is_overdue(self, last_screened: Column, as_of: Column) -> Column:
        """Whether the screening was never done, or last done strictly before the cutoff date."""
        return ~null_as_false(
            last_screened.cast("date") >= subtract_years(as_of, self.years)
        )


@dataclass(frozen=True)
class RuleSet:
    """Site-configurable parameters for the clinical measures."""

    chronic: Concept
    acute: Concept
    hospice: Concept
    screenings: tuple[Screening, ...]
    chronic_weight: int = 2
    acute_weight: int = 3
    denominator_age: int = 65
    outlier_deviations: float = 2.0

    def risk_score(self, chronic_count: Column, acute_count: Column) -> Column:
        """Compute readmission risk as a weighted sum of chronic and acute encounter counts."""
        return chronic_count * self.chronic_weight + acute_count * self.acute_weight

    def updated(self, settings: Mapping[str, Any]) -> RuleSet:
        """Return a copy with fields overridden from a plain mapping, such as parsed JSON."""
        overrides = dict(settings)
        if unknown := sorted(overrides.keys() - {field.name for field in fields(self)}):
            raise ConfigurationError(f"A rule set has no fields {unknown}.")
        for name in overrides.keys() & {"chronic", "acute", "hospice"}:
            overrides[name] = _build_concept(**overrides[name])
        if "screenings" in overrides:
            overrides["screenings"] = tuple(
                _build_screening(**entry) for entry in overrides["screenings"]
            )
        return replace(self, **overrides)


def _build_concept(**term_lists: list[str]) -> Concept:
    return Concept(**{name: tuple(terms) for name, terms in term_lists.items()})


def _build_screening(
    name: str, years: int, gender: str | None = None, **term_lists: list[str]
) -> Screening:
    return Screening(name, _build_concept(**term_lists), years, gender)


# Default code lists (ICD-10, SNOMED CT and LOINC) and description keywords.
DETAIL = RuleSet(
    chronic=Concept(("I10", "E11", "185347001", "162673000"), ("hypertensi", "diabet")),
    acute=Concept(("J18", "A41"), ("pneumoni", "sepsis")),
    hospice=Concept(("Z66", "Z51.5"), ("hospice",)),
    screenings=(
        Screening(
            "colonoscopy", Concept(("73761001", "46680005"), ("colonoscopy",)), years=10
        ),
        Screening(
            "mammogram", Concept(("24606-6", "39156-5"), ("mammogram",)), years=2
        ),
    ),
)

# The mart uses fewer chronic codes, matches screenings by code only and limits mammogram
# eligibility to patients recorded as F.
MART = replace(
    DETAIL,
    chronic=Concept(("I10", "E11"), ("hypertensi", "diabet")),
    screenings=(
        Screening("colonoscopy", Concept(("73761001", "46680005")), years=10),
        Screening("mammogram", Concept(("24606-6", "39156-5")), years=2, gender="F"),
    ),
)
