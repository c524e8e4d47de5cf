"""The electronic-table message feed: parse, validate, quarantine.

Each message carries a JSON payload.  Payloads are parsed once into Spark's
VARIANT type, and every declared field is checked for presence and JSON type
inside the JVM (``schema_of_variant``), so an integer sent as a quoted string
is told apart from a number without any Python code.  A card or bet message
is either accepted into its typed table or quarantined with exactly one
reason; heartbeats are neither.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitboss.model import FEED_BET_TOPIC, FEED_CARD_TOPIC, FEED_HEARTBEAT_TOPIC

# Declared fields of each topic: payload name -> (output column, JSON type, required).
# JSON types are "integer", "string" and "time" (a string holding an ISO-8601 time).
CARD_FIELDS = {
    "table": ("table_id", "integer", True),
    "seq": ("seq", "integer", True),
    "dealt_at": ("dealt_at", "time", True),
    "face": ("face", "string", False),
    "shoe": ("shoe_id", "integer", False),
}
BET_FIELDS = {
    "wager": ("wager_id", "integer", True),
    "table": ("table_id", "integer", True),
    "seq": ("seq", "integer", True),
    "amount": ("amount", "integer", True),
    "placed_at": ("placed_at", "time", True),
    "player": ("player_id", "integer", False),
}

MALFORMED, MISSING_FIELD, BAD_TYPE, UNKNOWN_TOPIC = (
    "malformed",
    "missing_field",
    "bad_type",
    "unknown_topic",
)

_VARIANT = "_v"
DATE_AND_TIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{1,2}:[0-9]{2}"
# Stands behind the payload while it is parsed; text after the object would part the two.
_END = "end of payload"


def _field(name: str) -> Column:
    return F.expr(f"variant_get({_VARIANT}, '$.{name}')")


def _absent(name: str) -> Column:
    """Missing from the object, or present as JSON null."""
    f = _field(name)
    return f.isNull() | F.expr(f"is_variant_null(variant_get({_VARIANT}, '$.{name}'))")


def _json_type(name: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get({_VARIANT}, '$.{name}'))")


def _time_text(name: str) -> Column:
    """The field's text as a UTC instant: a date and a time, in UTC unless an offset follows."""
    text = F.expr(f"variant_get({_VARIANT}, '$.{name}', 'string')")
    whole_hours = F.regexp_replace(text, "([+-][0-9]{2})$", "$1:00")
    zoned = F.when(text.rlike("Z$|[+-][0-9]{2}:?[0-9]{2}$"), text).when(text.rlike("[+-][0-9]{2}$"), whole_hours).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(DATE_AND_TIME), F.try_to_timestamp(zoned))


def _type_ok(name: str, kind: str) -> Column:
    t = _json_type(name)
    if kind == "integer":
        return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    if kind == "string":
        return t == F.lit("STRING")
    return (t == F.lit("STRING")) & _time_text(name).isNotNull()


def _typed(name: str, kind: str) -> Column:
    if kind == "integer":
        return F.expr(f"try_variant_get({_VARIANT}, '$.{name}', 'bigint')")
    if kind == "string":
        return F.expr(f"try_variant_get({_VARIANT}, '$.{name}', 'string')")
    return _time_text(name)


def _reason(fields: dict[str, tuple[str, str, bool]]) -> Column:
    is_object = F.expr(f"schema_of_variant({_VARIANT})").startswith("OBJECT")
    missing = reduce(lambda a, b: a | b, [_absent(n) for n, (_, _, req) in fields.items() if req])
    wrong = reduce(
        lambda a, b: a | b,
        [~_absent(n) & ~F.coalesce(_type_ok(n, k), F.lit(False)) for n, (_, k, _) in fields.items()],
    )
    return (
        F.when(F.col(_VARIANT).isNull() | ~F.coalesce(is_object, F.lit(False)), F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_FIELD))
        .when(wrong, F.lit(BAD_TYPE))
    )


def _whole_object(parsed: Column) -> Column:
    """The payload, if nothing but the end mark follows it."""
    end = F.try_variant_get(parsed, "$[1]", "string") == _END
    return F.when(end & F.variant_get(parsed, "$[2]", "variant").isNull(), F.variant_get(parsed, "$[0]", "variant"))


def classify(feed: DataFrame) -> DataFrame:
    """Every non-heartbeat message with its parsed fields and a quarantine ``reason``.

    ``reason`` is null for a usable message.  Typed columns of both topics are
    present (null where they do not apply).  Repeated deliveries stay; callers
    pick one message per identity.
    """
    # Filters move below plain columns and repeat what these compute; exploded ones they leave
    # alone, so each payload is parsed just once.
    text = F.concat(F.lit("["), "payload", F.lit(f', "{_END}"]'))
    parsed = feed.where(F.col("topic") != F.lit(FEED_HEARTBEAT_TOPIC)).select(
        "*", F.explode_outer(F.transform(F.array(F.try_parse_json(text)), _whole_object)).alias(_VARIANT)
    )
    is_card = F.col("topic") == F.lit(FEED_CARD_TOPIC)
    is_bet = F.col("topic") == F.lit(FEED_BET_TOPIC)
    reason = (
        F.when(is_card, _reason(CARD_FIELDS))
        .when(is_bet, _reason(BET_FIELDS))
        .otherwise(F.lit(UNKNOWN_TOPIC))
    )
    columns = {}
    for fields, cond in ((CARD_FIELDS, is_card), (BET_FIELDS, is_bet)):
        for name, (out, kind, _) in fields.items():
            value = F.when(cond, _typed(name, kind))
            columns[out] = value if out not in columns else F.coalesce(columns[out], value)
    return parsed.select(
        "topic",
        "shard",
        "pos",
        "payload",
        "received_at",
        reason.alias("reason"),
        *[c.alias(n) for n, c in columns.items()],
    )


def _earliest(rows: DataFrame, key: str, keep: list[str]) -> DataFrame:
    """One row per ``key``: the message received first (then lowest shard, pos).

    A partially aggregated min over a struct led by the ordering columns, so
    repeated deliveries and competing messages collapse map-side.
    """
    first = F.min(F.struct("received_at", "shard", "pos", *keep)).alias("m")
    picked = rows.groupBy(key).agg(first)
    return picked.select(key, *[F.col(f"m.{c}").alias(c) for c in ["received_at", "shard", "pos", *keep]])


def feed_cards(classified: DataFrame) -> DataFrame:
    """Accepted card messages, one per seq, face exactly as sent."""
    valid = classified.where((F.col("topic") == F.lit(FEED_CARD_TOPIC)) & F.col("reason").isNull())
    picked = _earliest(valid, "seq", ["table_id", "face", "shoe_id", "dealt_at"])
    return picked.select(
        "seq", "table_id", "face", "shoe_id", "dealt_at", "shard", "pos", "received_at"
    )


def feed_bets(classified: DataFrame) -> DataFrame:
    """Accepted bet messages, one per wager id; a missing or null player is uncarded play."""
    valid = classified.where((F.col("topic") == F.lit(FEED_BET_TOPIC)) & F.col("reason").isNull())
    picked = _earliest(valid, "wager_id", ["table_id", "seq", "player_id", "amount", "placed_at"])
    return picked.select(
        "wager_id",
        "table_id",
        "seq",
        "player_id",
        "amount",
        "placed_at",
        "shard",
        "pos",
        "received_at",
    )


def feed_quarantine(classified: DataFrame) -> DataFrame:
    """Unusable messages, once per (shard, pos), with their reason and raw payload."""
    bad = classified.where(F.col("reason").isNotNull())
    return bad.select("shard", "pos", "topic", "reason", "payload").dropDuplicates(["shard", "pos"])
