"""Schema drift in JSON documents: fields that were added, went missing or changed their type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER, TEXT, FLAG, LIST, OBJECT = "number", "text", "flag", "list", "object"

#: Expected fields of a forecast payload. A dict is an object, and a list holds its elements' fields.
PAYLOAD_FIELDS = {
    "payload_id": NUMBER, "city_id": NUMBER, "city": TEXT, "timezone": TEXT, "fetched_at": TEXT,
    "daily": [{"dt": NUMBER, "temp": {"day": NUMBER, "min": NUMBER, "max": NUMBER}}],
}

CHANGES = "array<struct<field:string,change:string>>"


def _kind(value: Column) -> Column:
    """What a variant holds; null for a JSON null."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema.startswith("OBJECT"), OBJECT).when(schema.startswith("ARRAY"), LIST)
        .when(schema == "STRING", TEXT).when(schema == "BOOLEAN", FLAG).when(schema != "VOID", NUMBER)
    )


def _change(field: Column, change: str) -> Column:
    return F.struct(field.alias("field"), F.lit(change).alias("change"))


def _changes(value: Column, expected: dict, prefix: str) -> Column:
    """All changes in an object and in what it holds."""
    def of_fields(fields: Column) -> Column:
        names = F.array(*[F.lit(name) for name in expected])
        known = F.map_keys(fields)
        found = [
            F.transform(F.array_except(known, names), lambda k: _change(F.concat(F.lit(prefix), k), "added")),
            F.transform(F.array_except(names, known), lambda k: _change(F.concat(F.lit(prefix), k), "missing")),
        ]
        for name, kind in expected.items():
            at = F.element_at(fields, F.lit(name))
            wanted = OBJECT if isinstance(kind, dict) else LIST if isinstance(kind, list) else kind
            fits, below = _kind(at) == wanted, F.array().cast(CHANGES)
            if isinstance(kind, dict):
                below = _changes(at, kind, f"{prefix}{name}.")
            elif isinstance(kind, list):
                elements = F.filter(at.cast("array<variant>"), lambda x: _kind(x).isNotNull())
                fits &= F.forall(elements, lambda x: _kind(x) == OBJECT)
                below = F.flatten(F.transform(elements, lambda x: _changes(x, kind[0], f"{prefix}{name}.")))
            retyped = F.array(_change(F.lit(prefix + name), "retyped")).cast(CHANGES)
            found.append(F.when(at.isNull(), F.array().cast(CHANGES)).when(fits, below).otherwise(retyped))
        return F.array_distinct(F.concat(*[f.cast(CHANGES) for f in found]))

    fields = F.map_filter(value.cast("map<string,variant>"), lambda _, x: _kind(x).isNotNull())
    # Computed once and handed on, since every expected field looks into it.
    return F.element_at(F.transform(F.array(fields), of_fields), 1)


def schema_drift(documents: DataFrame, expected: dict, text: str, order: list[str]) -> DataFrame:
    """Each changed ``field`` with its ``change``, the number of ``documents`` and the ``first`` of them.

    ``text`` names the column of JSON documents, each an object. ``order`` names columns that tell
    which document came first; ``first`` is a struct of them. A change is ``added`` (present but not
    expected), ``missing`` (expected, but absent from an object that is present) or ``retyped``. It counts
    once per document, however many list elements show it. A JSON null counts as absent.
    """
    changes = F.explode(_changes(F.parse_json(text), expected, ""))
    found = documents.select(*order, changes.alias("found")).select("found.*", F.struct(*order).alias("at"))
    return found.groupBy("field", "change").agg(F.count("*").alias("documents"), F.min("at").alias("first"))
