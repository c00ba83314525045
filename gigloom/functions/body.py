"""Decoding the JSON bodies of the request log into typed columns.

Each body field becomes two columns: ``<field>__kind`` (absent, null, string,
number, boolean, array or object) and ``<field>__text`` (the value as text; the
JSON text for numbers, arrays and objects).  Numbers sent as text stay text
here, so each job decides how to read them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigloom.functions.numbers import money, whole_number
from gigloom.functions.text import is_blank

_VARIANT = "__body_variant"


def _kind(type_name: Column) -> Column:
    return (
        F.when(type_name.isNull(), F.lit("absent"))
        .when(type_name == "VOID", F.lit("null"))
        .when(type_name == "STRING", F.lit("string"))
        .when(type_name == "BOOLEAN", F.lit("boolean"))
        .when(type_name.startswith("ARRAY"), F.lit("array"))
        .when(type_name.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def decode_body(df: DataFrame, fields: Iterable[str], body: str = "body") -> DataFrame:
    """Add ``is_object`` and the kind and text of each field of the JSON body.

    The body is parsed once; each field's type name is computed once in its own
    projection and the kind is derived from it in the next one.  Of a key given
    twice the last value counts, as in common JSON readers; Spark takes this from
    a session setting, which is switched on here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fields = list(fields)
    v = F.col(_VARIANT)
    out = df.withColumn(_VARIANT, F.expr(f"try_parse_json({body})"))
    out = out.withColumn("is_object", F.coalesce(F.expr(f"schema_of_variant({_VARIANT})").startswith("OBJECT"), F.lit(False)))
    typed = []
    for f in fields:
        path = F.lit(f"$.{f}")
        typed.append(F.when(F.col("is_object"), F.expr(f"schema_of_variant(variant_get({_VARIANT}, '$.{f}'))")).alias(f"{f}__type"))
        typed.append(F.when(F.col("is_object"), F.try_variant_get(v, path, "string")).alias(f"{f}__text"))
        if f == "skills":
            typed.append(F.when(F.col("is_object"), F.try_variant_get(v, path, "array<bigint>")).alias("skills__array"))
    out = out.select("*", *typed).drop(_VARIANT)
    kinds = [F.when(F.col("is_object"), _kind(F.col(f"{f}__type"))).alias(f"{f}__kind") for f in fields]
    out = out.select("*", *kinds)
    return out.drop(*[f"{f}__type" for f in fields if f != "skills"])


def kind(field: str) -> Column:
    return F.col(f"{field}__kind")


def text(field: str) -> Column:
    return F.col(f"{field}__text")


def missing(field: str) -> Column:
    """The field fails the required-field rule: absent, null, false, or blank text."""
    k = kind(field)
    return (
        k.isin("absent", "null")
        | ((k == "boolean") & (text(field) == "false"))
        | ((k == "string") & is_blank(text(field)))
    )


def first_missing(fields: Iterable[str]) -> Column:
    """Name of the first required field that fails, or NULL."""
    return F.coalesce(*[F.when(missing(f), F.lit(f)) for f in fields], F.lit(None).cast("string"))


def whole(field: str) -> Column:
    return whole_number(kind(field), text(field))


def money_of(field: str) -> Column:
    return money(kind(field), text(field))


def skills_valid() -> Column:
    """The skills field is an array of JSON integers (possibly empty)."""
    arr = F.col("skills__array")
    return (
        (kind("skills") == "array")
        & F.col("skills__type").isin("ARRAY<BIGINT>", "ARRAY<VOID>")
        & arr.isNotNull()
        & F.forall(arr, lambda x: x.isNotNull())
    )


def positive_skill_ids() -> Column:
    """The skill ids above 0, in the order sent."""
    return F.filter(F.col("skills__array"), lambda x: x > 0)
