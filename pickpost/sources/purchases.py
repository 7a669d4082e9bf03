"""Implicit ratings derived from the quantity each customer purchased per part or brand."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pickpost.functions.expressions import is_finite
from pickpost.functions.frames import aggregate, union_all
from pickpost.operators.joins import lookup


@dataclass(frozen=True)
class Purchases:
    """Orders, line items and parts. Line items that reference an unknown order or part are ignored."""

    orders: DataFrame
    lines: DataFrame
    parts: DataFrame

    def customers(self) -> DataFrame:
        """Return each distinct ``user_id`` with an order, regardless of its line items."""
        return self._buyers().select("user_id").distinct()

    def listed_parts(self) -> DataFrame:
        return self.parts.selectExpr("bigint(p_partkey) AS item_id")

    def brands(self) -> DataFrame:
        return self.parts.selectExpr("p_brand AS item_id").distinct()

    def part_ratings(self) -> DataFrame:
        """Return the total quantity per customer and part."""
        totals = aggregate(
            self._bought(), ["user_id", "part"], "sum(quantity) AS rating"
        )
        return lookup(
            totals.toDF("user_id", "item_id", "rating"),
            self.listed_parts(),
            ["item_id"],
        )

    def brand_ratings(self) -> DataFrame:
        """Sum quantity per customer and brand, adding a null placeholder row so every customer is counted."""
        brands = self.parts.selectExpr(
            "bigint(p_partkey) AS part", "p_brand AS item_id"
        )
        brand_purchases = lookup(self._bought(), brands, ["part"]).select(
            "user_id", "item_id", "quantity"
        )
        with_placeholders = union_all(brand_purchases, self._buyers().select("user_id"))
        return aggregate(
            with_placeholders, ["user_id", "item_id"], "sum(quantity) AS rating"
        )

    def _buyers(self) -> DataFrame:
        valid_orders = self.orders.filter("o_custkey IS NOT NULL")
        return valid_orders.selectExpr(
            "bigint(o_orderkey) AS order_id", "bigint(o_custkey) AS user_id"
        )

    def _bought(self) -> DataFrame:
        line_items = self.lines.selectExpr(
            "bigint(l_orderkey) AS order_id",
            "bigint(l_partkey) AS part",
            "double(l_quantity) AS quantity",
        )
        return line_items.filter(is_finite("quantity")).join(self._buyers(), "order_id")
