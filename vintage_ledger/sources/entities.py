"""The entity directory, tidied for labelling and grouping reports."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

# Unicode white space (Java's \s with the Unicode character class flag).
_SPACE = r"(?U)\s+"


@F.pandas_udf(T.StringType())
def _nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC normalisation, which Spark SQL has no built-in for."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def tidy_text(text) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), _SPACE, " ")


def clean_entity_type(entity_type) -> Column:
    """'City ' and 'CITY' both give 'city'."""
    return F.lower(tidy_text(entity_type))


def entity_directory_clean(entities: DataFrame, filings: DataFrame) -> DataFrame:
    """One row per entity with its tidy name and type and its filing span.

    The filing span aggregates distinct vintages per entity first, so an
    entity that resubmits very often contributes at most one row per vintage
    to the per-entity step.
    """
    vintages = filings.select("entity_id", "fiscal_year", "quarter").distinct()
    span = (vintages.groupBy("entity_id")
            .agg(F.min("fiscal_year").alias("first_fiscal_year"),
                 F.max("fiscal_year").alias("last_fiscal_year"),
                 F.count(F.lit(1)).alias("vintage_count")))
    return (entities.join(span, "entity_id", "left")
            .select("entity_id",
                    tidy_text(_nfc(F.col("entity_name"))).alias("display_name"),
                    clean_entity_type("entity_type").alias("entity_type"),
                    "region_code", "population", "first_fiscal_year", "last_fiscal_year",
                    F.coalesce(F.col("vintage_count"), F.lit(0)).alias("vintage_count")))


def entity_types(entities: DataFrame) -> DataFrame:
    """entity_id with its cleaned type and region, for grouping."""
    return entities.select("entity_id", clean_entity_type("entity_type").alias("entity_type"),
                           "region_code")
