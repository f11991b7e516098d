"""Plain-Python statements of the payload rules, for checking the Spark codec.

They run on a few thousand rows in one process; the library never uses them.
"""

from __future__ import annotations

import json

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)


def _reject_constant(name):
    raise ValueError(name)


def parse_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _text_ok(obj, key):
    value = obj.get(key)
    return value is None or isinstance(value, str)


def _int_ok(obj, key, bounds):
    value = obj.get(key)
    if value is None:
        return True
    return isinstance(value, int) and not isinstance(value, bool) and bounds[0] <= value <= bounds[1]


def view(text):
    """Decoded view tuple, or None when the payload is bad."""
    obj = parse_object(text)
    if obj is None:
        return None
    if not all(_text_ok(obj, k) for k in ("event", "messageid", "userid")):
        return None
    props, ctx = obj.get("properties"), obj.get("context")
    if props is not None and not (isinstance(props, dict) and _text_ok(props, "productid")):
        return None
    if ctx is not None and not (isinstance(ctx, dict) and _text_ok(ctx, "source")):
        return None
    return (
        obj.get("messageid"),
        obj.get("event"),
        obj.get("userid"),
        (props or {}).get("productid"),
        (ctx or {}).get("source"),
    )


def order(text):
    """Decoded order tuple, or None when the payload is bad."""
    obj = parse_object(text)
    if obj is None:
        return None
    if not all(_text_ok(obj, k) for k in ("event", "messageid", "userid")):
        return None
    if not _int_ok(obj, "orderid", INT64):
        return None
    items = obj.get("lineitems")
    decoded = None
    if items is not None:
        if not isinstance(items, list):
            return None
        decoded = []
        for item in items:
            if item is None:
                decoded.append(None)
                continue
            if not isinstance(item, dict) or not _text_ok(item, "productid") or not _int_ok(item, "quantity", INT32):
                return None
            decoded.append((item.get("productid"), item.get("quantity")))
    return (obj.get("messageid"), obj.get("event"), obj.get("userid"), decoded, obj.get("orderid"))


def is_blank(text):
    return text is None or text.strip() == "" and all(c in " \t\n\r\x0b\x0c" for c in text)
