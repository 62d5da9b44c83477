"""Reading named keys out of a click payload.

A payload is either ``k=v&k=v`` text or a flat JSON object. Keys are
case-sensitive and the first occurrence of a key wins (``str_to_map`` and
``from_json`` would either fail on or keep the last of repeated keys).

``k=v`` text, the common form, is split on ``&`` once per row and each key is
the first part that starts with ``key=``: plain string comparisons, no regular
expression. Only JSON payloads are read with a regular expression per key, and
only on those rows. Everything stays in JVM expressions; there is no Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.columns import as_int, as_long

# Output column, payload keys in order of preference, and type of each field
# the click jobs read.
PAYLOAD_FIELDS: tuple[tuple[str, tuple[str, ...], str], ...] = (
    ("calling_page_id", ("callingPage", "cp"), "int"),
    ("event_family", ("fam",), "string"),
    ("event_action", ("act",), "string"),
    ("sid", ("sid",), "string"),
    ("module_id", ("mod",), "string"),
    ("onboarding_flow", ("flow",), "string"),
    ("tags", ("tags",), "string"),
    ("error_code", ("err",), "string"),
    ("show_id", ("show",), "long"),
    ("filter_name", ("flt",), "string"),
)


def _first(payload: Column, pattern: str) -> Column:
    # Group 1 of the first match, or NULL when the pattern does not occur.
    return F.get(F.regexp_extract_all(payload, F.lit(pattern), 1), 0)


def kv_parts(payload) -> Column:
    """The ``&``-separated parts of a ``k=v`` payload."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.split(p, "&")


def kv_value(parts: Column, key: str) -> Column:
    """Value of the first ``key=`` part; NULL when no part starts with it."""
    prefix = f"{key}="
    hit = F.get(F.filter(parts, lambda x: x.startswith(prefix)), 0)
    return F.substring(hit, len(prefix) + 1, 1 << 30)


def json_value(payload, key: str) -> Column:
    """Text of the first ``"key": value`` of a flat JSON payload; JSON null is NULL."""
    p = F.col(payload) if isinstance(payload, str) else payload
    k = re.escape(key)
    token = _first(p, rf'"{k}"\s*:\s*("(?:[^"\\]|\\.)*"|[^,}}\s]*)')
    unquoted = F.when(token.startswith('"'), F.regexp_extract(token, r'^"(.*)"$', 1))
    return F.when(token == "null", F.lit(None).cast("string")).otherwise(F.coalesce(unquoted, token))


def is_json(payload) -> Column:
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.ltrim(p).startswith("{")


def payload_value(payload, key: str, parts: Column | None = None) -> Column:
    """Raw text of the first occurrence of ``key``; NULL when it is absent."""
    parts = kv_parts(payload) if parts is None else parts
    return F.when(is_json(payload), json_value(payload, key)).otherwise(kv_value(parts, key))


def extract_fields(df: DataFrame, payload: str = "payload",
                   fields: Sequence[tuple[str, tuple[str, ...], str]] = PAYLOAD_FIELDS,
                   to_filter: bool = False) -> DataFrame:
    """Add one typed column per field; non-numeric text in a numeric field is NULL.

    The payload is split once (a helper column dropped at the end), and each
    field looks its keys up in the parts. With ``to_filter``, later filters test
    the finished columns; otherwise Spark moves such filters before the parsing
    and repeats it there for every mention of a column.
    """
    split = df.withColumn("__kv", kv_parts(payload))
    cols = {}
    for name, keys, dtype in fields:
        raw = F.coalesce(*[payload_value(payload, k, F.col("__kv")) for k in keys])
        if dtype == "int":
            raw = as_int(raw)
        elif dtype == "long":
            raw = as_long(raw)
        cols[name] = raw
    if to_filter:
        # Filters on generated columns stay behind the generator.
        parsed = F.inline(F.array(F.struct(*[c.alias(name) for name, c in cols.items()])))
        return split.select(*df.columns, parsed)
    return split.withColumns(cols).drop("__kv")
