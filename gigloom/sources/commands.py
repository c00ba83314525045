"""The raw request log: typed reading, body decoding and the ingest split into accepted and rejected rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigloom.functions.body import decode_body
from gigloom.schemas import ACTIONS, OPTIONAL_FIELDS, REQUIRED_FIELDS

Tables = Mapping[str, DataFrame]

BODY_FIELDS = tuple(sorted({f for fs in REQUIRED_FIELDS.values() for f in fs} | {f for fs in OPTIONAL_FIELDS.values() for f in fs}))


def classify_commands(commands: DataFrame) -> DataFrame:
    """One row per distinct seq with the ingest verdict.

    ``reason`` is 'malformed' when the body is not a JSON object, else
    'unknown_action' when the action is not one of the known ones (exact text),
    else NULL.  A missing actor is left for the change jobs to judge.
    """
    cmds = decode_body(commands.distinct(), [])
    reason = (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(~F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False)), F.lit("unknown_action"))
    )
    return cmds.select("seq", "ts", "action", "actor_id", "body", reason.alias("reason")).withColumn(
        "accepted", F.col("reason").isNull()
    )


# From the end of the last match on: anything but numbers, with whole strings in it, then one number.
_NEXT_NUMBER = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'


def decoded_accepted(classified: DataFrame) -> DataFrame:
    """Accepted commands with every body field decoded.

    A number keeps the text that was sent, such as 35.00 or 1.50e1: JSON readers
    would shorten it, so it is read from a body whose numbers are put in quotes.
    """
    acc = decode_body(classified.where("accepted").drop("reason", "accepted"), BODY_FIELDS)
    acc = acc.withColumn("quoted", F.try_parse_json(F.regexp_replace("body", F.lit(_NEXT_NUMBER), F.lit('$1"$2"'))))
    columns = ["seq", "ts", "action", "actor_id"]
    for f in BODY_FIELDS:
        sent = F.try_variant_get("quoted", F.lit(f"$.{f}"), "string")
        text = F.when(F.col(f"{f}__kind") == "number", sent).otherwise(F.col(f"{f}__text"))
        columns += [f"{f}__kind", text.alias(f"{f}__text")]
    return acc.select(*columns)


def rejects(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("accepted")).select("seq", "action", "reason")
