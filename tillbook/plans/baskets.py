"""Which products the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import ensure_checkpoint_dir

#: Products of one customer that are paired in one place; larger baskets are dealt out.
BLOCK_PRODUCTS = 500


def basket_pairs(bought: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every pair (product_a < product_b) of products of one customer, from distinct (customer_id, product_id).

    The products of a customer are dealt into blocks, and each two blocks meet
    under a key of their own, so no task holds all pairs of a large basket.
    """
    sizes = bought.groupBy("customer_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = bought.join(sizes, "customer_id")
    own = F.pmod(F.hash("product_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = placed.select("customer_id", F.col("product_id").alias("product_a"), own.alias("i"), other.alias("j"))
    right = placed.select("customer_id", F.col("product_id").alias("product_b"), other.alias("i"), own.alias("j"))
    return left.join(right, ["customer_id", "i", "j"]).where("product_a < product_b").select("product_a", "product_b")


def cross_sell(fact: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Customers who bought both products of a pair, and how much more often that happens than by chance.

    ``lift`` is the share of customers with both over the product of the shares
    with each.  Buying a product again changes nothing.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    bought = fact.where("customer_id IS NOT NULL AND product_id IS NOT NULL").select("customer_id", "product_id").distinct().checkpoint()
    everyone = bought.select("customer_id").distinct().count()
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("n"))
    both = basket_pairs(bought, block).groupBy("product_a", "product_b").agg(F.count("*").alias("customers_both"))
    for side in ("a", "b"):
        both = both.join(buyers.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"customers_{side}")), f"product_{side}")
    expected = F.col("customers_a").cast("double") * F.col("customers_b")
    return both.select("product_a", "product_b", "customers_both", "customers_a", "customers_b",
                       (F.col("customers_both").cast("double") * everyone / expected).alias("lift"))
