"""Source-to-model column mappings and their parsing rules."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error, trim, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from chartmill.errors import SchemaError
from chartmill.functions import parsing
from chartmill.functions.logic import null_as_false

_TEMPORAL_TYPES = (DateType, TimestampNTZType, TimestampType)


def _is_not_blank(text: Column) -> Column:
    return trim(text) != ""


@dataclass(frozen=True)
class FieldParser:
    """Rules for parsing a string, or casting an already typed column, to a target type."""

    expected: str
    data_type: DataType
    parse: Callable[[Column], Column]
    castable: tuple[type[DataType], ...]
    must_parse: Callable[[Column], Column] = _is_not_blank

    def rejects(self, text: Column) -> Column:
        """Return whether the value fails validation in strict mode."""
        return null_as_false(self.must_parse(text)) & self.parse(text).isNull()


DAY = FieldParser(
    "day", DateType(), parsing.parse_day, _TEMPORAL_TYPES, parsing.has_day_shape
)
SCREENING_DAY = FieldParser(
    "day", DateType(), parsing.parse_screening_day, _TEMPORAL_TYPES
)
TIME = FieldParser("time", TimestampNTZType(), parsing.parse_time, _TEMPORAL_TYPES)
AMOUNT = FieldParser("number", parsing.AMOUNT, parsing.parse_decimal, (NumericType,))
NUMBER = FieldParser("number", DoubleType(), parsing.parse_number, (NumericType,))


@dataclass(frozen=True)
class Field:
    """A model column. It is a string unless ``reading`` specifies a parser."""

    name: str
    source: str
    reading: FieldParser | None = None

    def read(self, source_type: DataType, strict: bool) -> Column:
        """Convert the source column from ``source_type`` to this field's type."""
        source_col = col(self.source)
        parser = self.reading
        if parser and isinstance(source_type, parser.castable):
            return source_col.try_cast(parser.data_type)
        text = _as_text(source_col, source_type)
        if parser is None:
            return text
        if not strict:
            return parser.parse(text)
        # Omit the value from the message to keep PII out of the logs.
        error_message = (
            f"Column {self.source} has a value that is not a {parser.expected}."
        )
        return when(parser.rejects(text), raise_error(lit(error_message))).otherwise(
            parser.parse(text)
        )


def _as_text(value: Column, source_type: DataType) -> Column:
    if isinstance(source_type, DoubleType):
        # Avoid scientific notation (1.85347001E8) for codes that were inferred as doubles.
        integer_text = when(
            value % 1 == 0, value.try_cast("decimal(38,0)").cast("string")
        )
        return coalesce(integer_text, value.cast("string"))
    return value.cast("string")


@dataclass(frozen=True)
class Model:
    """The typed schema of one extract. ``extras`` can be selected by name but are not stored."""

    table: str
    fields: tuple[Field, ...]
    extras: tuple[Field, ...] = ()

    def select(
        self,
        df: DataFrame,
        columns: Sequence[str] = (),
        *,
        strict: bool = False,
        keep: Iterable[str] = (),
    ) -> DataFrame:
        """Select the given model columns (default: all stored ones), then the ``keep`` columns.

        An unparseable value becomes null or, with ``strict``, fails the job.
        """
        schema = df.schema
        if missing := [
            source for source in self.sources(columns) if source not in schema.names
        ]:
            raise SchemaError(f"The {self.table} extract lacks the columns {missing}.")
        return df.select(
            *(
                f.read(schema[f.source].dataType, strict).alias(f.name)
                for f in self._pick(columns)
            ),
            *keep,
        )

    def sources(self, columns: Sequence[str]) -> list[str]:
        """Return the distinct source columns of the given model columns."""
        return list(dict.fromkeys(field.source for field in self._pick(columns)))

    def parsed(self, columns: Sequence[str]) -> list[str]:
        """Return the non-string columns among the given model columns."""
        return [field.name for field in self._pick(columns) if field.reading]

    def _pick(self, columns: Sequence[str]) -> Sequence[Field]:
        fields_by_name = {field.name: field for field in self.fields + self.extras}
        return [fields_by_name[name] for name in columns] or self.fields


PATIENTS = Model(
    "patients",
    (
        Field("patient_id", "id"),
        Field("birth_date", "birthdate", DAY),
        Field("death_date", "deathdate", DAY),
        Field("ssn", "ssn"),
        Field("drivers_license", "drivers"),
        Field("passport", "passport"),
        Field("prefix", "prefix"),
        Field("first_name", "first"),
        Field("middle_name", "middle"),
        Field("last_name", "last"),
        Field("marital_status", "marital"),
        Field("race", "race"),
        Field("ethnicity", "ethnicity"),
        Field("gender", "gender"),
        Field("birthplace", "birthplace"),
        Field("address", "address"),
        Field("city", "city"),
        Field("state", "state"),
        Field("zip", "zip"),
        Field("healthcare_expenses", "healthcare_expenses", AMOUNT),
        Field("healthcare_coverage", "healthcare_coverage", AMOUNT),
    ),
)

ENCOUNTERS = Model(
    "encounters",
    (
        Field("encounter_id", "id"),
        Field("start_timestamp", "start", TIME),
        Field("stop_timestamp", "stop", TIME),
        Field("patient_id", "patient"),
        Field("organization_id", "organization"),
        Field("provider_id", "provider"),
        Field("payer_id", "payer"),
        Field("encounter_class", "encounterclass"),
        Field("procedure_code", "code"),
        Field("procedure_description", "description"),
        Field("base_encounter_cost", "base_encounter_cost", AMOUNT),
        Field("total_claim_cost", "total_claim_cost", AMOUNT),
        Field("payer_coverage", "payer_coverage", AMOUNT),
        Field("reason_code", "reasoncode"),
        Field("reason_description", "reasondescription"),
    ),
)

OBSERVATIONS = Model(
    "observations",
    (
        Field("observation_timestamp", "date", TIME),
        Field("patient_id", "patient"),
        Field("encounter_id", "encounter"),
        Field("category", "category"),
        Field("observation_code", "code"),
        Field("observation_description", "description"),
        Field("observation_value", "value"),
        Field("units", "units"),
    ),
    extras=(
        Field("screening_day", "date", SCREENING_DAY),
        Field("date_as_written", "date"),
        Field("measured", "value", NUMBER),
    ),
)

MODELS = (PATIENTS, ENCOUNTERS, OBSERVATIONS)

# Columns that are usually selected together.
LIFE_DATE_COLUMNS = ("birth_date", "death_date")
STAY_COLUMNS = ("start_timestamp", "stop_timestamp")
REASON_COLUMNS = ("reason_code", "reason_description")
OBSERVATION_CODE_COLUMNS = ("observation_code", "observation_description")
