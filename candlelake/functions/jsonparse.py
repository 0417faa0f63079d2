"""Strict, case-sensitive JSON parsing of landed lines and feed messages.

A line is usable only when it is exactly one JSON object: truncated text, trailing
garbage and a key repeated inside one object are all rejected, while keys that
differ only by case (``e``/``E``, ``t``/``T``, ...) are distinct. The payload is
read through Spark's variant type, whose field lookup is case-sensitive whatever
``spark.sql.caseSensitive`` says, so the job does not depend on a session setting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Venue payload keys (case-sensitive) and the bronze column each one fills.
PAYLOAD_FIELDS = [("e", "event_type"), ("E", "event_time_ms"), ("s", "symbol")]
KLINE_FIELDS = [
    ("t", "kline_start_time_ms"),
    ("T", "kline_close_time_ms"),
    ("i", "interval"),
    ("f", "first_trade_id"),
    ("L", "last_trade_id"),
    ("o", "open_price"),
    ("h", "high_price"),
    ("l", "low_price"),
    ("c", "close_price"),
    ("v", "base_volume"),
    ("q", "quote_volume"),
    ("V", "taker_buy_base_volume"),
    ("Q", "taker_buy_quote_volume"),
    ("n", "trade_count"),
    ("x", "is_closed"),
]

ENVELOPE_FIELDS = [("ingestion_time", "ingestion_time"), ("source_system", "source_system"), ("stream", "stream")]

# A candle's keys in the order in which the venue sends them, and the keys of a message whose values are not text.
WRITTEN_KLINE_FIELDS = [(k, dict(KLINE_FIELDS).get(k, f"unread_{k}")) for k in "t T s i f L o c h l v n x q V Q B".split()]
_NOT_TEXT = {"E": "bigint", "t": "bigint", "T": "bigint", "f": "bigint", "L": "bigint", "n": "bigint", "x": "boolean"}


def _line_type(member) -> str:
    """Type of a landed candle update; ``member`` gives the name and type of each (key, name) field."""
    envelope, payload, kline = (",".join(member(*f) for f in fields) for fields in (ENVELOPE_FIELDS, PAYLOAD_FIELDS, WRITTEN_KLINE_FIELDS))
    return f"struct<{envelope},payload:struct<{payload},k:struct<{kline}>>>"


_AS_WRITTEN = _line_type(lambda key, name: f"`{key}`:{_NOT_TEXT.get(key, 'string')}")
_AS_TEXT = _line_type(lambda key, name: f"`{name}`:string")


def written_fields() -> list[tuple[str, str, str]]:
    """JSON Pointer, JSON type and column in ``_line`` (see ``read_lines``) of each field in a candle update's payload."""
    kinds = {"bigint": "number", "boolean": "boolean"}
    nested = [("", "payload", PAYLOAD_FIELDS), ("/k", "payload.k", WRITTEN_KLINE_FIELDS)]
    return [("/k", "object", "payload.k")] + [(f"{path}/{key}", kinds.get(_NOT_TEXT.get(key), "string"), f"{of}.{name}") for path, of, fields in nested for key, name in fields]


def _struct_of_text(keys) -> str:
    return "struct<" + ",".join(f"`{k}`:string" for k in keys) + ">"


def json_object(text) -> Column:
    """Variant of ``text`` when it is exactly one JSON object, else NULL.

    ``try_parse_json`` stops at the end of the first value and ignores what follows.
    The text is therefore first parsed as the first of two array elements, the second being
    the text's own hash: that one is found in second place only if the text before it
    is one complete value. Such a value is an object if it begins with a brace.
    """
    text = F.col(text) if isinstance(text, str) else text
    mark = F.hex(F.xxhash64(text))
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    complete = F.try_variant_get(pair, "$[1]", "string") == mark
    is_object = text.rlike(r"^[ \t\r\n]*\{")
    return F.when(is_object & complete, F.try_parse_json(text))


def read_lines(df: DataFrame, text: str, *keep: Column) -> DataFrame:
    """The columns ``keep``, with each landed line read as ``_line`` or, failing that, as ``_v``.

    Reading known fields into a struct costs a fraction of a variant, but overlooks repeated
    keys and trailing text. So ``_line`` (the fields as text, under their bronze names) is given only
    where writing the struct as JSON yields the very text it came from: such a text is one
    whole object without repeated keys. All other lines are parsed by ``json_object`` into ``_v``.
    """
    read = df.select(*keep, F.col(text).alias("_text"), F.from_json(text, _AS_WRITTEN, {"mode": "PERMISSIVE"}).alias("_read"))
    same = F.coalesce(F.to_json("_read", {"ignoreNullFields": "true"}) == F.col("_text"), F.lit(False))
    names = read.columns[:-2]
    split = read.select(*names, "_text", "_read", same.alias("_same"))
    split = split.select(*names, F.when(F.col("_same"), F.col("_read").cast(_AS_TEXT)).alias("_line"), F.when(~F.col("_same"), F.col("_text")).alias("_rest"))
    return split.select(*names, "_line", json_object("_rest").alias("_v"))


def text_fields(v: Column, path: str, fields) -> Column:
    """Struct of the object at ``path`` with each (key, name) field as text, renamed to ``name``.

    NULL when the path is missing or not an object; a missing key gives a NULL field.
    Case-colliding keys are read by exact name and renamed by position.
    """
    keys = [k for k, _ in fields]
    names = [n for _, n in fields]
    raw = F.try_variant_get(v, path, _struct_of_text(keys))
    return raw.cast(_struct_of_text(names))


def string_field(v: Column, path: str) -> Column:
    """Value at ``path`` only when it is a JSON string, else NULL."""
    node = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(node, "$", "string"))


def has_object(v: Column, path: str) -> Column:
    """True when ``path`` holds a JSON object."""
    return F.coalesce(F.try_variant_get(v, path, "map<string,variant>").isNotNull(), F.lit(False))
