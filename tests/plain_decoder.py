"""A plain-Python decoder of wire payloads, written independently of the
Spark expressions, used as the brute-force check in tests.  It parses
with the ``ast`` module (which never evaluates) and checks the same rules."""

from __future__ import annotations

import ast
import base64
import binascii
import datetime as dt
import re

LEGACY_TOPIC = "zone-counts-v0"


def _literal(node):
    if isinstance(node, ast.Constant) and isinstance(node.value, str):
        return "str", node.value
    if isinstance(node, ast.Constant) and type(node.value) is int:
        return "int", node.value
    if (isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.USub)
            and isinstance(node.operand, ast.Constant) and type(node.operand.value) is int):
        return "int", -node.operand.value
    return None, None


def parse_time(text: str):
    for layout, pattern in (("%Y-%m-%d %H:%M:%S", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"),
                            ("%Y-%m-%d-%H-%M-%S", r"\d{4}-\d\d-\d\d-\d\d-\d\d-\d\d")):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, layout)
            except ValueError:
                return None
    return None


def decode(topic: str, value: bytes | None):
    """``(time, counts)`` for a valid payload, else ``None``."""
    if value is None:
        return None
    raw = value
    if topic == LEGACY_TOPIC:
        try:
            wrapped = value.decode("ascii")
            if not wrapped:
                return None
            raw = base64.b64decode(wrapped, validate=True)
        except (UnicodeDecodeError, binascii.Error, ValueError):
            return None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        node = ast.parse(text.strip(), mode="eval").body
    except (SyntaxError, ValueError):
        return None
    if not isinstance(node, ast.Dict):
        return None
    items = []
    for k, v in zip(node.keys, node.values):
        if k is None:
            return None
        kt, kv = _literal(k)
        vt, vv = _literal(v)
        if kt != "str" or vt is None:
            return None
        items.append((kv, vt, vv))
    keys = [k for k, _, _ in items]
    if len(set(keys)) != len(keys) or "time" not in keys:
        return None
    counts = {}
    time = None
    for k, vt, vv in items:
        if k == "time":
            if vt != "str":
                return None
            time = parse_time(vv)
            if time is None:
                return None
        else:
            if vt != "int" or vv < 0 or vv >= 2 ** 63:
                return None
            counts[k] = vv
    return time, counts
