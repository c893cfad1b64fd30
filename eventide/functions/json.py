"""JSON payloads: validity, schema inference over many documents, typed parsing.

Parsing runs in the JVM. Inference uses ``schema_of_variant_agg``, an
ordinary aggregate, so it is computed per partition and merged, never by
gathering documents in one place.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DoubleType, LongType, StructField, StructType)

# Follows a document that is parsed together with it, to show that the document ended there.
_END = "_end"
# Names what a document says, whatever its form. No column of a parsed document has this name.
IDENTITY = "_identity"
# Stands before a number that is kept as it was written: a private character that no text uses.
_NUMBER = "\uE0F1"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Variant type names that have no typed counterpart in a parsed table:
# exact decimals are read as doubles, and a value seen only as null, or with
# conflicting types, is kept as its JSON text.
_VARIANT_TO_DDL = (
    (re.compile(r"(: |<)DECIMAL\(\d+,\d+\)"), r"\1DOUBLE"),
    (re.compile(r"(: |<)VOID\b"), r"\1STRING"),
    (re.compile(r"(: |<)VARIANT\b"), r"\1STRING"),
    (re.compile(r"(^|: |<)OBJECT<"), r"\1STRUCT<"),
)


def as_text(col: str | Column) -> Column:
    """Binary message body decoded as UTF-8 text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def looks_like_object(text: Column) -> Column:
    """Text whose first non-blank character opens a JSON object."""
    return text.rlike(r"^\s*\{")


def _followed_by_end(text: Column) -> Column:
    """``[<text>,{"_end":true}]``: an array of two exactly if the text is one JSON value; null for broken UTF-8."""
    return F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]')))


def json_value(text: Column) -> Column:
    """The document as a VARIANT, or null when it is not exactly one JSON value."""
    # The array binds the parsed text, so that it is parsed only once.
    return F.transform(F.array(F.try_parse_json(_followed_by_end(text))), lambda both: F.when(
        F.size(F.try_variant_get(both, "$", "array<variant>")) == 2, F.try_variant_get(both, "$[0]", "variant")))[0]


def json_identity(text: Column) -> Column:
    """Equal for documents that are equal in every field at every depth; null for what isn't one JSON value.

    The order of keys, white space and escapes don't matter, a key with null is
    like an absent one, and ``1`` and ``"1"`` differ.
    """
    # A VARIANT lists the fields of an object by name. The array binds the text, which is then made only once.
    return F.transform(F.array(F.to_json(json_value(text))), lambda plain: F.md5(_without_nulls(plain).cast("binary")))[0]


def _without_nulls(plain: Column) -> Column:
    """Compact JSON without the fields that are null."""
    field = f"{_STRING}:null"
    quick = F.regexp_replace(plain, f"(?<=\\{{)(?:{field},?)++|,{field}(?=[,}}])", "")
    # Where a string begins like the end of such a field, strings are matched whole, so that none is taken for a field.
    careful = F.regexp_replace(plain, f"{field}(?:,|(?=}}))|({_STRING})", "$1")
    careful = F.regexp_replace(careful, f"({_STRING})|,(?=}})", "$1")
    return F.when(plain.contains(':":null') | plain.contains(',":null') | plain.contains('{":null') | plain.contains('[":null'),
                  careful).otherwise(quick)


def exact_json_value(text: Column) -> Column:
    """Like ``json_value``, for use with ``exact_json`` and ``exact_scalar``, which give numbers back as written."""
    marked = F.regexp_replace(text, rf'\G((?:[^"0-9\-]++|{_STRING})*+)(-?[0-9][0-9.eE+\-]*+)', f'$1"{_NUMBER}$2"')
    return F.when(json_value(text).isNotNull(), json_value(marked))


def exact_json(v: Column) -> Column:
    """A value as JSON on one line."""
    return F.regexp_replace(F.to_json(v), f'"{_NUMBER}([^"]*)"', "$1")


def exact_scalar(v: Column) -> Column:
    """A scalar's text: a string as its raw text, anything else as its JSON literal; null for containers."""
    kind = F.schema_of_variant(v)
    return (F.when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(None).cast("string"))
            .when(kind == "STRING", F.regexp_replace(F.variant_get(v, "$", "string"), f"^{_NUMBER}", ""))
            .otherwise(F.to_json(v)))


def infer_object_schema(df: DataFrame, text_col: str) -> StructType:
    """One struct schema covering every JSON object in ``text_col``.

    Numbers that are always whole become bigint, any fraction or exponent
    makes a double, and a field seen only as null or with mixed kinds becomes
    a string. Fields of nested objects are merged the same way.
    """
    text = F.col(text_col)
    objects = (df.filter(looks_like_object(text)).select(json_value(text).alias("doc"))
               .filter(F.col("doc").isNotNull()))
    found = objects.agg(F.schema_of_variant_agg("doc").alias("s")).first()
    if found is None or found["s"] is None or not found["s"].startswith("OBJECT<"):
        return StructType([])
    ddl = found["s"]
    for pattern, replacement in _VARIANT_TO_DDL:
        ddl = pattern.sub(replacement, ddl)
    parsed = DataType.fromDDL(ddl)
    assert isinstance(parsed, StructType)
    return parsed


def parse_once(df: DataFrame, text_col: str, schema: StructType, alias: str = "doc") -> DataFrame:
    """Add ``alias``: the text as a struct, or null unless it is exactly one JSON object.

    Text before or after the object, single quotes, ``NaN`` and broken UTF-8
    are not accepted. A value that doesn't fit its field's type gives null
    there. Where field names differ only in case, later ones get a number, so
    that all can be columns. The parse sits inside a generator (``explode`` of
    a one-element array), so filters on its fields can't repeat it.
    """
    both = StructType([*schema.fields, StructField(_END, BooleanType())])
    parsed = F.from_json(_followed_by_end(F.col(text_col)), ArrayType(both), _STRICT)
    pair = "_parsed_pair"
    found = df.select("*", F.explode(F.array(parsed)).alias(pair))
    complete = (F.size(pair) == 2) & F.coalesce(F.col(pair)[1][_END], F.lit(False))
    return found.withColumn(alias, F.when(complete, F.col(pair)[0].dropFields(_END).cast(distinct_names(schema)))).drop(pair)


def distinct_names(schema: StructType) -> StructType:
    """The schema with top-level names that differ in more than case: a later ``Name`` becomes ``Name_2``."""
    taken = {IDENTITY}
    fields = []
    for field in schema.fields:
        name, n = field.name, 1
        while name.lower() in taken:
            n += 1
            name = f"{field.name}_{n}"
        taken.add(name.lower())
        fields.append(StructField(name, field.dataType))
    return StructType(fields)


def parse_objects(df: DataFrame, text_col: str, schema: StructType, alias: str = "doc") -> DataFrame:
    """Parse ``text_col`` with a declared schema, keeping only rows that hold one JSON object."""
    return parse_once(df, text_col, schema, alias).filter(F.col(alias).isNotNull())


def malformed_objects(df: DataFrame, text_col: str, schema: StructType) -> DataFrame:
    """Rows whose text is null or not exactly one JSON object (the complement of ``parse_objects``)."""
    return parse_once(df, text_col, schema, "_doc").filter(F.col("_doc").isNull()).drop("_doc")


def merge_types(declared: DataType, inferred: DataType) -> DataType:
    """The declared type, with fields that only the data has added at every level."""
    if isinstance(declared, StructType) and isinstance(inferred, StructType):
        found = {f.name: f.dataType for f in inferred.fields}
        known = [StructField(f.name, merge_types(f.dataType, found.pop(f.name, f.dataType))) for f in declared.fields]
        return StructType([*known, *(StructField(name, kind) for name, kind in found.items())])
    if isinstance(declared, ArrayType) and isinstance(inferred, ArrayType):
        return ArrayType(merge_types(declared.elementType, inferred.elementType))
    return declared


def _kind(value: object) -> str | None:
    """The type that a parsed JSON value has on its own; None for null."""
    kinds = {bool: "boolean", int: "bigint", float: "double", str: "string", dict: "struct", list: "array"}
    return kinds.get(type(value))


def _fields(value: object, path: str, found: set[tuple[str, str | None]]) -> None:
    """Add (path, kind) of every field in ``value``: names joined by '.', array elements marked '[]'."""
    waiting = [(value, path)]
    while waiting:
        value, path = waiting.pop()
        if isinstance(value, dict):
            for key, child in value.items():
                name = f"{path}.{key}" if path else key
                found.add((name, _kind(child)))
                waiting.append((child, name))
        elif isinstance(value, list):
            waiting += [(child, f"{path}[]") for child in value]


def _field_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: set[tuple[str, str | None]] = set()
        for text in batch.column(0):
            _fields(json.loads(text.as_py()), "", found)
        yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], pa.string()) for i in (0, 1)],
                                         names=["path", "kind"])


def field_types(df: DataFrame, text_col: str) -> DataFrame:
    """(path, data_type) for every field that any JSON object in ``text_col`` has at any depth.

    Whole numbers are bigint and others double, also where both occur. A path
    with other mixed types, or with nothing but null, is a string. Documents
    can nest to any depth, which column expressions can't follow, so each batch
    of them is walked in Python; only its distinct pairs are shuffled.
    """
    text = F.col(text_col)
    objects = df.filter(looks_like_object(text) & json_value(text).isNotNull()).select(text.alias("text"))
    kinds = F.array_sort("kinds")
    return (objects.mapInArrow(_field_kinds, "path string, kind string")
            .groupBy("path").agg(F.collect_set("kind").alias("kinds"))
            .select("path", F.when(F.size("kinds") == 1, kinds[0])
                    .when(kinds == F.array(F.lit("bigint"), F.lit("double")), "double").otherwise("string").alias("data_type")))


def children(doc: Column) -> Column:
    """Key/value entries of an object, or index/value entries of an array, as
    ``array<struct<key string, value variant>>``; null for a scalar."""
    as_map = F.try_variant_get(doc, "$", "map<string,variant>")
    as_list = F.try_variant_get(doc, "$", "array<variant>")
    from_map = F.transform(F.map_entries(as_map), lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    from_list = F.transform(as_list, lambda v, i: F.struct(i.cast("string").alias("key"), v.alias("value")))
    return F.coalesce(from_map, from_list)
