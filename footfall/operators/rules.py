"""Association rule mining and rule-based recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from footfall.operators.baskets import find_containing_baskets, count_baskets
from footfall.operators.itemsets import frequent_itemsets, leave_one_out_subsets
from footfall.plans.ordering import top_per_group
from footfall.plans.staging import materialize


def mine_rules(
    baskets: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Mine association rules as ``(antecedent, consequent, support, confidence, lift)``."""
    itemsets = materialize(frequent_itemsets(baskets, min_support))
    antecedents = itemsets.selectExpr("items AS rest", "support AS rest_support")
    consequents = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS item", f"support / {count_baskets(baskets)} AS item_share"
    )
    return (
        leave_one_out_subsets(itemsets)
        .join(antecedents, "rest")
        .withColumn("confidence", expr("support / rest_support"))
        .filter(col("confidence") >= min_confidence)
        .join(consequents, "item")
        .selectExpr(
            "rest AS antecedent",
            "item AS consequent",
            "support",
            "confidence",
            "confidence / item_share AS lift",
        )
    )


def recommend_from_rules(baskets: DataFrame, rules: DataFrame, n: int) -> DataFrame:
    """Recommend the top ``n`` items not already in each basket, ranked by rule confidence.

    Returns ``(basket, position, item, confidence, n_rules)``.
    """
    rules = materialize(
        rules.selectExpr("antecedent AS items", "consequent AS item", "confidence")
    )
    candidates = (
        find_containing_baskets(rules.select("items").distinct(), baskets)
        .join(rules, "items")
        .groupBy("basket", "item")
        .agg(expr("max(confidence) AS confidence"), expr("count(*) AS n_rules"))
        .join(baskets, ["basket", "item"], "anti")
    )
    top_n = top_per_group(candidates, ["basket"], [desc("confidence"), "item"], n)
    return top_n.select("basket", "position", "item", "confidence", "n_rules")
