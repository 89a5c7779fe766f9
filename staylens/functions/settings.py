"""Parsing of the hotel settings document into compset edges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_truthy(v: Column) -> Column:
    """Truthiness of a JSON value: NULL, "", 0, false, [] and {} are false."""
    kind = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
        .when(kind == "STRING", F.try_variant_get(v, "$", "string") != "")
        .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(kind.startswith("ARRAY") | kind.startswith("OBJECT"), F.to_json(v).isin("[]", "{}") == F.lit(False))
        .otherwise(F.try_variant_get(v, "$", "double") != 0)
    )


def _as_text(v: Column) -> Column:
    """The value as text: strings unchanged, booleans as True/False, other values as JSON text."""
    kind = F.schema_of_variant(v)
    return (
        F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
        .when(kind == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), "True").otherwise("False"))
        .otherwise(F.to_json(v))
    )


def competitor_entries(settings: Column) -> Column:
    """Array of competitor ids named by a settings document.

    Takes each object of the ``competitors`` list; its ``hotel_id`` when truthy, else its
    ``name`` when truthy. Non-objects are skipped. A NULL, blank, malformed or non-object
    document names none. Ids are returned as given (no trimming, case kept).
    """
    doc = F.try_parse_json(settings)
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    items = F.when(is_object, F.try_variant_get(doc, "$.competitors", "array<variant>"))

    def pick(e: Column) -> Column:
        hid = F.try_variant_get(e, "$.hotel_id", "variant")
        name = F.try_variant_get(e, "$.name", "variant")
        obj = F.schema_of_variant(e).startswith("OBJECT")
        return (
            F.when(~obj, F.lit(None).cast("string"))
            .when(_is_truthy(hid), _as_text(hid))
            .when(_is_truthy(name), _as_text(name))
        )

    return F.filter(F.transform(F.coalesce(items, F.array().cast("array<variant>")), pick), lambda x: x.isNotNull())
