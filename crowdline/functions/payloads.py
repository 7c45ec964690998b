"""Wire payloads as column expressions.

A message value is the text of one flat dict, ``time`` first, then one
``'zone_N': count`` entry per zone, e.g.::

    {'time': '2024-03-04 08:15:48', 'zone_1': 8, 'zone_2': 6}

The legacy topic wraps the same text in base64.  Decoding validates the text
against the grammar of such a dict and extracts its pairs with regular
expressions; payload text is never evaluated.  Encoding renders the same
layout.  Everything runs as native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdline.functions.times import DASHED_LAYOUT, SECOND_LAYOUT, parse_utc_any, utc_text

# One key: value pair.  Keys and string values are quoted with ' or ";
# other values are integer literals.
PAIR_PATTERN = r"""('[^']*'|"[^"]*")\s*:\s*('[^']*'|"[^"]*"|-?[0-9]+)"""
# A whole payload: braces around zero or more pairs separated by commas.  The
# repeat is possessive, so long payloads need no deep call stack.
DICT_PATTERN = (r"^\s*\{\s*(?:" + PAIR_PATTERN + r"(?:\s*,\s*" + PAIR_PATTERN
                + r")*+)?\s*\}\s*$")
BASE64_PATTERN = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"

TIME_KEY = "time"


def _unquote(c: Column) -> Column:
    return F.substring(c, F.lit(2), F.length(c) - 2)


def _is_quoted(c: Column) -> Column:
    return c.startswith("'") | c.startswith('"')


def read_text(df: DataFrame, value: str = "value", base64=False) -> DataFrame:
    """Add ``_text`` (payload bytes as text, base64-unwrapped where asked)
    and ``_read_error`` (why the bytes are unreadable, else null).

    ``base64`` is a bool or a boolean column saying which rows are wrapped.
    """
    b64 = F.lit(base64) if isinstance(base64, bool) else base64
    a = df.withColumn("_b64", b64).withColumn("_wrapped", F.try_validate_utf8(value))
    w = F.col("_wrapped")
    b = a.withColumn("_b64_ok", w.rlike(BASE64_PATTERN) & (F.length(w) > 0))
    c = b.withColumn("_raw", F.when(F.col("_b64"), F.when(F.col("_b64_ok"), F.try_to_binary(w, F.lit("base64"))))
                     .otherwise(F.col(value)))
    d = c.withColumn("_text", F.try_validate_utf8("_raw"))
    t = F.col("_text")
    error = (F.when(F.col(value).isNull(), F.lit("null value"))
             .when(F.col("_b64") & (w.isNull() | ~F.col("_b64_ok")), F.lit("invalid base64"))
             .when(t.isNull(), F.lit("invalid utf-8"))
             .when(F.trim(t) == "", F.lit("empty payload")))
    return d.withColumn("_read_error", error).drop("_b64", "_wrapped", "_b64_ok", "_raw")


def decode_text(df: DataFrame, text: str = "_text", read_error: str = "_read_error",
                time_layouts=(SECOND_LAYOUT, DASHED_LAYOUT)) -> DataFrame:
    """Add ``time``, ``counts`` and ``error`` decoded from a text column.

    The payload must follow the grammar of a flat dict; ``time`` must be a
    quoted string in one of ``time_layouts`` naming a real UTC second; every
    other key needs an integer count >= 0 that fits a long; no key may
    repeat.  ``counts`` keeps payload order.

    Keys and values are extracted as two parallel arrays and checked with
    built-in array functions; each step is its own projection so that every
    regular expression runs once per row.
    """
    base = [c for c in df.columns if c not in (text, read_error)]
    t = F.col(text)
    parsed = F.col(read_error).isNull() & t.rlike(DICT_PATTERN)
    step1 = df.select(
        *base, read_error,
        F.when(parsed, F.transform(F.regexp_extract_all(t, F.lit(PAIR_PATTERN), 1), _unquote)).alias("_keys"),
        F.when(parsed, F.regexp_extract_all(t, F.lit(PAIR_PATTERN), 2)).alias("_vals"))
    keys, vals = F.col("_keys"), F.col("_vals")
    step2 = step1.select(*base, read_error, "_keys", "_vals",
                         F.array_position(keys, TIME_KEY).alias("_tpos"),
                         F.size(F.array_distinct(keys)).alias("_n_keys"))
    pos = F.col("_tpos")
    # Values of every key but time: the value array with the time slot cut out.
    rest_vals = F.concat(F.slice(vals, F.lit(1), pos - 1), F.slice(vals, pos + 1, F.size(vals)))
    step3 = step2.select(
        *base, read_error, "_keys", "_n_keys", "_tpos",
        F.when(pos > 0, F.element_at(vals, pos.cast("int"))).alias("_time_raw"),
        F.array_remove(keys, TIME_KEY).alias("_rest_keys"),
        # A quoted value or a number beyond a long casts to null.
        F.when(pos > 0, rest_vals).try_cast("array<bigint>").alias("_numbers"))
    time_raw = F.col("_time_raw")
    step4 = step3.select(*base, read_error, "_keys", "_n_keys", "_tpos", "_time_raw", "_rest_keys",
                         "_numbers", parse_utc_any(_unquote(time_raw), time_layouts).alias("_time"))
    numbers = F.col("_numbers")
    error = (F.when(F.col(read_error).isNotNull(), F.col(read_error))
             .when(keys.isNull(), F.lit("not a flat dict of literals"))
             .when(F.col("_n_keys") != F.size(keys), F.lit("repeated key"))
             .when(F.col("_tpos") == 0, F.lit("missing time"))
             .when(~_is_quoted(time_raw), F.lit("time is not a string"))
             .when(F.col("_time").isNull(), F.lit("invalid time"))
             .when(F.size(F.array_compact(numbers)) != F.size(numbers),
                   F.lit("count is not an integer that fits a long"))
             .when(F.array_min(numbers) < 0, F.lit("negative count")))
    step5 = step4.select(*base, "_rest_keys", "_numbers", "_time", error.alias("error"))
    ok = F.col("error").isNull()
    # The one-row generator ends the projection chain: filters on the
    # decoded columns then run after decoding, instead of being pushed down
    # and rewritten into the whole decoding expression (which would repeat
    # its regular expressions for every reference).
    row = F.struct(
        *[F.col(c) for c in base], F.when(ok, F.col("_time")).alias("time"),
        F.when(ok, F.map_from_arrays(F.col("_rest_keys"), numbers)).alias("counts"),
        F.col("error"))
    return step5.select(F.inline(F.array(row)))


def encode_payload(time: Column, zones, base64: bool = False) -> Column:
    """Render a reading as payload bytes: ``{'time': '...', 'zone_N': n, ...}``.

    Zones whose count is null are left out.  With ``base64`` the bytes are
    the standard base64 text (with padding, without line breaks) of the
    UTF-8 payload.
    """
    parts = [F.concat(F.lit("'time': '"), utc_text(time), F.lit("'"))]
    for z in zones:
        name = z if isinstance(z, str) else z[0]
        value = F.col(name) if isinstance(z, str) else z[1]
        parts.append(F.concat(F.lit(f"'{name}': "), value.cast("string")))
    text = F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))
    data = F.encode(text, "UTF-8")
    if base64:
        return F.encode(F.regexp_replace(F.base64(data), r"[\r\n]", ""), "US-ASCII")
    return data
