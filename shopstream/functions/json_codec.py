"""Strict JSON codec for view and order payloads, as column expressions.

A payload is *good* when it is exactly one JSON object whose present fields
have the declared types. Spark's JSON reader is lenient in ways that would let
bad payloads through (numbers accepted for text fields, single quotes,
trailing data after the object), so goodness is checked on the parsed VARIANT
value instead: ``schema_of_variant`` reports the JSON type of each field, and
wrapping the text in ``[`` ``]`` makes the parser reject anything after the
object. Everything runs inside the JVM; no Python UDF is involved.

Decoding then reads the validated variant with ``variant_get`` into the typed
record. Unknown fields are ignored and missing fields are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.schemas import LINE_ITEMS

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def _json_type(value: Column, path: str) -> Column:
    """JSON type name of the value at ``path``: ``VOID`` when absent or null."""
    return F.coalesce(F.schema_of_variant(F.try_variant_get(value, path, "variant")), F.lit("VOID"))


# Each check reads its type name once: expensive expressions are not repeated
# inside one expression tree.


def is_text(value: Column, path: str) -> Column:
    """Field is missing, JSON null, or a JSON string."""
    return _json_type(value, path).isin("VOID", "STRING")


def is_object(value: Column, path: str) -> Column:
    """Field is missing, JSON null, or a JSON object."""
    return _json_type(value, path).rlike("^(VOID$|OBJECT<)")


def is_array(value: Column, path: str) -> Column:
    """Field is missing, JSON null, or a JSON array."""
    return _json_type(value, path).rlike("^(VOID$|ARRAY<)")


def is_integer(value: Column, path: str, low: int | None = None, high: int | None = None) -> Column:
    """Field is missing, JSON null, or an integer literal within [low, high].

    Integers without fraction or exponent parse as BIGINT; ``3.0`` parses as a
    decimal and ``1e3`` as a double, and integers beyond 64 bits as decimals,
    so all of those are rejected. The type name and the range test are
    joined into one tag (``BIGINT:true`` when in range) so that each is
    computed once.
    """
    kind = _json_type(value, path)
    if low is None and high is None:
        return kind.isin("VOID", "BIGINT")
    number = F.try_variant_get(value, path, "bigint")
    in_range = F.lit(True)
    if low is not None:
        in_range = in_range & (number >= F.lit(low))
    if high is not None:
        in_range = in_range & (number <= F.lit(high))
    return F.concat_ws(":", kind, in_range.cast("string")).isin("VOID", "BIGINT:true")


def wrap_payload(text: Column) -> Column:
    """Parse text and its own hash as a list.

    The parser ignores what follows a complete value. A text that ends the list
    itself, as in ``{..}] x``, never gets as far as the hash, and no text can
    hold its own hash in that place.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def object_in(wrapped: Column, text: Column) -> Column:
    """The single JSON object of a wrapped payload (see ``wrap_payload``), else null.

    Bare numbers, strings, arrays, broken JSON and data after the object give
    null.
    """
    single = F.try_variant_get(wrapped, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))
    is_obj = F.try_variant_get(wrapped, "$[0]", "map<string,variant>").isNotNull()
    return F.when(single & is_obj, F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_object(text: Column) -> Column:
    """Parse text holding exactly one JSON object into a VARIANT, else null.

    For whole tables prefer ``with_payload``, which parses each text once.
    """
    return object_in(wrap_payload(text), text)


def with_payload(df, text: str, name: str = "payload"):
    """Add column ``name``: the parsed object of column ``text``, else null.

    The wrapped parse is its own column, so it runs once per row although
    the object test reads it three times.
    """
    return (
        df.withColumn("_wrapped", wrap_payload(F.col(text)))
        .withColumn(name, object_in(F.col("_wrapped"), F.col(text)))
        .drop("_wrapped")
    )


def select_where(df, condition: Column, *columns: Column | str):
    """Rows of ``df`` meeting ``condition``, projected to ``columns``.

    Equivalent to ``df.where(condition).select(*columns)``, but written as a
    generator: the optimizer moves a plain filter below the projections that
    parse payloads and inlines the parse into the predicate, repeating it for
    every field check. Here the condition and the columns are evaluated once
    per row, over the already parsed payload.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def view_is_good(value: Column) -> Column:
    """A parsed object is a good view: text ids, objects for properties and context."""
    return F.coalesce(
        value.isNotNull()
        & is_text(value, "$.event")
        & is_text(value, "$.messageid")
        & is_text(value, "$.userid")
        & is_object(value, "$.properties")
        & is_text(value, "$.properties.productid")
        & is_object(value, "$.context")
        & is_text(value, "$.context.source"),
        F.lit(False),
    )


def _item_is_good(item: Column) -> Column:
    return (
        F.coalesce(F.schema_of_variant(item), F.lit("VOID")).rlike("^(VOID$|OBJECT<)")
        & is_text(item, "$.productid")
        & is_integer(item, "$.quantity", INT32_MIN, INT32_MAX)
    )


def order_is_good(value: Column) -> Column:
    """A parsed object is a good order: text ids, well-typed line items, 64-bit order id."""
    items = F.try_variant_get(value, "$.lineitems", "array<variant>")
    return F.coalesce(
        value.isNotNull()
        & is_text(value, "$.event")
        & is_text(value, "$.messageid")
        & is_text(value, "$.userid")
        & is_array(value, "$.lineitems")
        & F.coalesce(F.forall(items, _item_is_good), F.lit(True))
        & is_integer(value, "$.orderid"),
        F.lit(False),
    )


def decode_view(value: Column) -> list[Column]:
    """Typed view columns from a validated object."""
    return [
        F.variant_get(value, "$.messageid", "string").alias("messageid"),
        F.variant_get(value, "$.event", "string").alias("event"),
        F.variant_get(value, "$.userid", "string").alias("userid"),
        F.variant_get(value, "$.properties.productid", "string").alias("productid"),
        F.variant_get(value, "$.context.source", "string").alias("source"),
    ]


def decode_order(value: Column) -> list[Column]:
    """Typed order columns from a validated object; line items keep their order."""
    return [
        F.variant_get(value, "$.messageid", "string").alias("messageid"),
        F.variant_get(value, "$.event", "string").alias("event"),
        F.variant_get(value, "$.userid", "string").alias("userid"),
        F.variant_get(value, "$.lineitems", LINE_ITEMS.simpleString()).alias("lineitems"),
        F.variant_get(value, "$.orderid", "bigint").alias("orderid"),
    ]


def encode_json(*fields: str | Column) -> Column:
    """UTF-8 JSON bytes of a struct of ``fields``; null fields are omitted."""
    return F.to_json(F.struct(*fields)).cast("binary")


def is_blank(text: Column) -> Column:
    """Text is empty or only white space."""
    return F.regexp_like(text, F.lit(r"^\s*$"))


def _number(value: Column, path: str) -> Column:
    """Integer at ``path``, also if it is written as text of digits; null for anything else."""
    kind = _json_type(value, path)
    text = F.try_variant_get(value, path, "string")
    digits = text.rlike(r"\A-?[0-9]+\z")
    return F.when(kind == "BIGINT", F.try_variant_get(value, path, "bigint")).when(
        (kind == "STRING") & digits, text.try_cast("bigint")
    )


def unquoted_order_is_good(value: Column) -> Column:
    """A parsed object is a good order once numbers written in quotes count as numbers."""
    items = F.try_variant_get(value, "$.lineitems", "array<variant>")

    def item_is_good(item: Column) -> Column:
        is_item = F.coalesce(F.schema_of_variant(item), F.lit("VOID")).rlike("^(VOID$|OBJECT<)")
        known = F.coalesce(_number(item, "$.quantity").between(INT32_MIN, INT32_MAX), F.lit(False))
        return is_item & is_text(item, "$.productid") & ((_json_type(item, "$.quantity") == "VOID") | known)

    return F.coalesce(
        value.isNotNull()
        & is_text(value, "$.event")
        & is_text(value, "$.messageid")
        & is_text(value, "$.userid")
        & is_array(value, "$.lineitems")
        & F.coalesce(F.forall(items, item_is_good), F.lit(True))
        & ((_json_type(value, "$.orderid") == "VOID") | _number(value, "$.orderid").isNotNull()),
        F.lit(False),
    )


def decode_unquoted_order(value: Column) -> list[Column]:
    """Typed order columns like those of ``decode_order``, with quoted numbers read as numbers."""
    items = F.transform(
        F.try_variant_get(value, "$.lineitems", "array<variant>"),
        lambda item: F.when(
            F.coalesce(F.schema_of_variant(item), F.lit("VOID")) != "VOID",
            F.struct(F.variant_get(item, "$.productid", "string").alias("productid"), _number(item, "$.quantity").cast("int").alias("quantity")),
        ),
    )
    changed = {"lineitems": items, "orderid": _number(value, "$.orderid")}
    names = ("messageid", "event", "userid", "lineitems", "orderid")
    return [changed.get(name, column).alias(name) for name, column in zip(names, decode_order(value))]
