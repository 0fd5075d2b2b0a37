"""Shopping carts: parse the cart text of a booking and expand it to lines.

A cart arrives as Python-literal text, for example
``[{'product_id': 1581, 'quantity': 2, 'item_price': 222990}]``. Whole-valued
floats (``2.0``) count as integers and ``None`` is null. A null, empty or
unparsable cart keeps its booking as one line with null item fields, so no
booking disappears from the lines.

Item statistics (count, units, value) are computed per booking with
higher-order functions on the parsed array, so booking-level marts never need
to explode and re-aggregate the lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.literals import JSON_OPTIONS, is_list_text, python_literal_to_json, whole_int

_RAW_ITEMS = "array<struct<product_id:double,quantity:double,item_price:double>>"


def parse_cart(text: Column) -> Column:
    """Cart text to ``array<struct<product_id:int, quantity:int, item_price:int>>``; null when unparsable."""
    raw = F.when(is_list_text(text), F.from_json(python_literal_to_json(text), _RAW_ITEMS, JSON_OPTIONS))
    return F.transform(raw, lambda it: F.struct(
        whole_int(it["product_id"]).alias("product_id"),
        whole_int(it["quantity"]).alias("quantity"),
        whole_int(it["item_price"]).alias("item_price"),
    ))


def item_count(items: Column) -> Column:
    """Number of items (0 for a null cart)."""
    return F.coalesce(F.array_size(items), F.lit(0))


def _long(c: Column) -> Column:
    return c.cast("bigint")


def _valued(it: Column) -> Column:
    return it["quantity"].isNotNull() & it["item_price"].isNotNull()


def units(items: Column) -> Column:
    """Sum of non-null quantities, 64-bit; null when no item has a quantity (as a SQL sum)."""
    return F.when(F.exists(items, lambda it: it["quantity"].isNotNull()),
                  F.aggregate(items, _long(F.lit(0)),
                              lambda acc, it: acc + F.coalesce(_long(it["quantity"]), _long(F.lit(0)))))


def items_value(items: Column) -> Column:
    """Sum of quantity x item_price over items with both present, 64-bit; null when there is none."""
    return F.when(F.exists(items, _valued),
                  F.aggregate(items, _long(F.lit(0)),
                              lambda acc, it: acc + F.when(_valued(it), _long(it["quantity"]) * _long(it["item_price"]))
                              .otherwise(_long(F.lit(0)))))


def explode_cart(df: DataFrame, items_col: str = "items", keep_position: bool = False) -> DataFrame:
    """One row per cart item with product_id, quantity and item_price; one null line for an empty cart.

    With ``keep_position`` an ``item_no`` column (1-based, null on the null line) is added.
    """
    others = [c for c in df.columns if c != items_col]
    exploded = df.select(*others, F.posexplode_outer(items_col).alias("_pos", "_item"))
    extra = [(F.col("_pos") + 1).cast("int").alias("item_no")] if keep_position else []
    return exploded.select(
        *others, *extra,
        F.col("_item.product_id").alias("product_id"),
        F.col("_item.quantity").alias("quantity"),
        F.col("_item.item_price").alias("item_price"),
    )
