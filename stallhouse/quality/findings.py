"""Row-level data quality findings: the keys and orders that need fixing at the source."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallhouse.functions.dates import seconds_between
from stallhouse.functions.numbers import MONEY_TOTAL_TYPE, total
from stallhouse.functions.text import first_match
from stallhouse.model import rules, star
from stallhouse.model.rules import MILESTONES
from stallhouse.operators.joins import lookup_join, anti_join, union_all
from stallhouse.operators.keys import key_not_null_sql, key_variants
from stallhouse.sources.schemas import RAW_TABLES, Tables

# The other staging tables already have exact duplicates removed.
_TABLES_KEEPING_DUPLICATES = ("stg_order_items", "stg_payments", "stg_reviews")

# Parent staging table -> foreign key relationship name -> child table.
_RELATIONSHIPS = {
    "stg_orders": {
        "item_order": "accepted_items",
        "payment_order": "accepted_payments",
        "review_order": "accepted_reviews",
    },
    "stg_products": {"item_product": "accepted_items"},
    "stg_sellers": {"item_seller": "accepted_items"},
    "stg_customers": {"order_customer": "accepted_orders"},
}

# Once persisted, these dimensions may also contain members loaded only from a change feed.
_CHANGE_FEED_DIMENSIONS = {"stg_products": "dim_product", "stg_sellers": "dim_seller"}

_STATUS_FINDINGS = {
    "delivery_missing": "order_status = 'delivered' AND delivery IS NULL",
    "delivery_unexpected": "order_status != 'delivered' AND delivery IS NOT NULL",
    "handover_missing": "order_status = 'shipped' AND carrier IS NULL",
    "handover_unexpected": f"order_status IN {rules.NOT_SHIPPED_STATUSES} AND carrier IS NOT NULL",
}

_PAYMENT_FINDINGS = {
    "no_items": "item_rows = 0",
    "no_payments": "payment_rows = 0",
    "overpaid": "difference > 0",
    "underpaid": rules.OTHERWISE,
}


def find_duplicate_natural_keys(tables: Tables) -> DataFrame:
    """Find duplicate natural keys in staging. A `variant_count` above one indicates a conflict."""

    def find_table_duplicates(table_name: str, key_cols: tuple[str, ...]) -> DataFrame:
        df = tables[table_name].filter(key_not_null_sql(key_cols))
        if table_name in _TABLES_KEEPING_DUPLICATES:
            variants = df.groupBy(
                *RAW_TABLES[table_name.replace("stg_", "raw_")]
            ).count()
        else:
            variants = df.withColumn("count", F.lit(1))
        return (
            variants.groupBy(*key_cols)
            .agg(
                F.sum("count").alias("duplicate_count"),
                F.count("*").alias("variant_count"),
            )
            .filter("duplicate_count > 1")
            .selectExpr(
                f"'{table_name}' AS table_name",
                f"{key_cols[0]} AS key_1",
                f"STRING({key_cols[1] if len(key_cols) > 1 else 'NULL'}) AS key_2",
                "duplicate_count",
                "variant_count",
            )
        )

    return union_all(
        find_table_duplicates(name, key) for name, key in rules.NATURAL_KEYS.items()
    )


def find_orphan_fact_keys(tables: Tables) -> DataFrame:
    """Find foreign keys in fact rows whose parent record is absent or quarantined."""

    def find_orphans(parent: str, relationships: dict[str, str]) -> DataFrame:
        (key,) = rules.NATURAL_KEYS[parent]
        foreign_keys = union_all(
            tables[child].selectExpr(f"'{name}' AS relationship", key)
            for name, child in relationships.items()
        )
        parent_df = tables[parent]
        if parent == "stg_orders":
            parent_df = parent_df.select(*RAW_TABLES["raw_orders"])
        counts = (
            foreign_keys.filter(key_not_null_sql([key]))
            .groupBy("relationship", key)
            .count()
        )
        if _CHANGE_FEED_DIMENSIONS.get(parent) in tables:
            counts = anti_join(counts, tables[_CHANGE_FEED_DIMENSIONS[parent]], key)
        return (
            counts.join(key_variants(parent_df, [key]), key, "left")
            .filter("has_conflict IS NOT FALSE")
            .selectExpr(
                "relationship",
                f"{key} AS missing_id",
                "count AS referring_rows",
                "if(has_conflict, 'quarantined', 'absent') AS cause",
            )
        )

    return union_all(find_orphans(*entry) for entry in _RELATIONSHIPS.items())


def find_out_of_order_milestones(tables: Tables) -> DataFrame:
    """Find each order's out-of-sequence milestone pairs, with the gap in seconds."""
    milestone_pairs = [
        F.struct(
            F.lit(earlier).alias("earlier_step"),
            F.lit(later).alias("later_step"),
            seconds_between(MILESTONES[later], MILESTONES[earlier]).alias(
                "seconds_backwards"
            ),
        )
        for earlier, later in combinations(MILESTONES, 2)
    ]
    predicates = [
        f"{later} < {earlier}"
        for earlier, later in combinations(MILESTONES.values(), 2)
    ]
    invalid_orders = tables["accepted_orders"].filter(" OR ".join(predicates))
    return invalid_orders.select(
        "order_id", F.inline(F.array(*milestone_pairs))
    ).filter("seconds_backwards > 0")


def find_status_conflicts(tables: Tables) -> DataFrame:
    """Find orders with a recognized status that conflicts with their milestone timestamps.

    The delivery outcome is derived from timestamps alone, so these are the orders on which the
    marts and the source system's status disagree.
    """
    return (
        tables["accepted_orders"]
        .filter(F.col("order_status").isin(*rules.STATUS_DESCRIPTIONS))
        .withColumnsRenamed(
            {column: milestone for milestone, column in MILESTONES.items()}
        )
        .withColumn("finding", first_match(_STATUS_FINDINGS))
        .filter("finding IS NOT NULL")
        .select("order_id", "order_status", "finding", "delivery_performance_status")
    )


def find_state_conflicts(tables: Tables) -> DataFrame:
    """Find customers and sellers whose state differs from the majority state of their zip prefix.

    Region is derived from state, so each mismatch assigns sales to a wrong or unknown region. Only
    geolocation points with a valid state code count, and a majority requires more than half of them.
    """
    valid_states = [
        state for states in rules.REGION_STATES.values() for state in states
    ]
    state_counts = (
        tables["raw_geolocation"]
        .groupBy(
            F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
            F.upper(F.trim("geolocation_state")).alias("likely_state"),
        )
        .count()
        .filter(F.col("likely_state").isin(valid_states))
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy("zip_code_prefix"))
    majority_states = state_counts.withColumn("point_share", share).filter(
        "point_share > 0.5"
    )
    parties = union_all(
        tables[f"accepted_{party}s"].selectExpr(
            f"'{party}' AS party",
            f"{party}_id AS party_id",
            f"{party}_zip_code_prefix AS zip_code_prefix",
            f"{party}_state AS state",
        )
        for party in ("customer", "seller")
    )
    return (
        lookup_join(parties, majority_states, "zip_code_prefix", how="inner")
        .filter("NOT state <=> likely_state")
        .select(*parties.columns, "likely_state", "point_share")
    )


def find_payment_mismatches(tables: Tables) -> DataFrame:
    """Find order ids, orphans included, whose valid payments differ from valid price plus freight."""
    billed_df = star.order_items(tables).selectExpr(
        "order_id",
        "1 AS item",
        f"if({rules.VALID_ITEM}, item_total_value, NULL) AS billed",
    )
    paid_df = star.payments(tables).selectExpr(
        "order_id",
        "1 AS payment",
        f"if({rules.VALID_PAYMENT}, payment_value, NULL) AS paid",
    )
    return (
        union_all([billed_df, paid_df])
        .groupBy("order_id")
        .agg(
            F.zeroifnull(total("billed")).alias("billed_value"),
            F.zeroifnull(total("paid")).alias("paid_value"),
            F.count("item").alias("item_rows"),
            F.count("payment").alias("payment_rows"),
        )
        .withColumn(
            "difference", F.expr("paid_value - billed_value").cast(MONEY_TOTAL_TYPE)
        )
        .filter("difference != 0")
        .join(star.orders(tables, "status"), "order_id", "left")
        .select(
            "order_id",
            "order_status",
            "billed_value",
            "paid_value",
            "difference",
            first_match(_PAYMENT_FINDINGS).alias("finding"),
        )
    )
