"""Boundary tests for the staging cleaning rules, with hand-computed expected values."""

from decimal import Decimal

from tests.support import collect_by_key, build_model, collect_rows


def test_customers_are_deduplicated_after_normalization(spark):
    customers = [
        ("a", "u", 1, "SÃO PAULO", " sp "),
        ("a", "u", 1, " são paulo", "SP"),
        ("b", "u", 1, "embu-guaçu", None),
        ("c", "u", 1, "", "\tSP"),
    ]
    staged_df = build_model(spark, raw_customers=customers)["stg_customers"]
    assert collect_by_key(
        staged_df, "customer_id", "customer_city", "customer_state", "customer_region"
    ) == {
        "a": ("São Paulo", "SP", "Southeast"),
        "b": ("Embu-Guaçu", None, "Unknown"),
        "c": ("", "\tSP", "Unknown"),
    }


def test_category_translation_joins_on_raw_name(spark):
    expected = {
        "a": "b",
        " a": "a",
        "A": "A",
        "blank": "blank",
        " ": "unknown",
        None: "unknown",
    }
    staged_df = build_model(
        spark,
        raw_products=[(category, category) for category in expected],
        raw_category_translation=[("a", " b "), ("blank", " ")],
    )["stg_products"]
    assert (
        collect_by_key(staged_df, "product_id", "product_category_name_english")
        == expected
    )


def test_weight_bands(spark):
    expected = {
        None: "Unknown",
        "499.99": "Light",
        "500": "Medium",
        "4999.99": "Medium",
        "5000": "Heavy",
    }
    products = [
        {"product_id": weight, "product_weight_g": weight} for weight in expected
    ]
    staged_df = build_model(spark, raw_products=products)["stg_products"]
    assert collect_by_key(staged_df, "product_id", "product_weight_band") == expected


def test_null_dimension_gives_zero_volume_and_unknown_size_band(spark):
    max_dimension = "99999999.99"
    dimensions = [
        (None, 10, 10),
        ("9.99", 10, 10),
        ("10", 10, 10),
        ("100", 10, 10),
        (max_dimension,) * 3,
    ]
    products = [(dims[0], None, None, None, None, None, *dims) for dims in dimensions]
    staged_df = build_model(spark, raw_products=products)["stg_products"]
    assert collect_by_key(
        staged_df, "product_id", "product_volume_cm3", "product_size_band"
    ) == {
        None: (0, "Unknown"),
        "9.99": (999, "Small"),
        "10": (1000, "Medium"),
        "100": (10_000, "Large"),
        max_dimension: (Decimal("999999999700000000029999.999999"), "Large"),
    }


def test_late_delivery_flag_compares_timestamps_and_ignores_status(spark):
    purchase_date = "2018-01-01"
    estimated_date = "2018-01-02"
    orders = [
        (
            "exact",
            "c",
            "canceled",
            purchase_date,
            None,
            None,
            estimated_date,
            estimated_date,
        ),
        (
            "a second",
            "c",
            None,
            purchase_date,
            None,
            None,
            f"{estimated_date} 00:00:01",
            estimated_date,
        ),
        (
            "no promise",
            "c",
            None,
            purchase_date,
            None,
            None,
            f"{estimated_date} 00:07:12",
            None,
        ),
        ("open", "c", "delivered", purchase_date, None, None, None, estimated_date),
    ]
    columns = (
        "delivery_days",
        "delay_days",
        "is_late_delivery",
        "delivery_performance_status",
    )
    assert collect_by_key(
        build_model(spark, raw_orders=orders)["stg_orders"], "order_id", *columns
    ) == {
        "exact": (1, 0, False, "delivered_on_time"),
        "a second": (1, 0, True, "delivered_late"),
        "no promise": (Decimal("1.01"), None, False, "delivered_on_time"),
        "open": (None, None, False, "not_delivered"),
    }


def test_invalid_amounts_are_flagged_and_kept(spark):
    items = [("o", 1, "p", "s", None, price, 2) for price in (None, "-0.01", 0, 0)]
    staged_df = build_model(spark, raw_order_items=items)["stg_order_items"]
    assert collect_rows(
        staged_df, "item_total_value", "has_invalid_price", "has_invalid_freight"
    ) == [
        (None, True, False),
        (Decimal("1.99"), True, False),
        (2, False, False),
        (2, False, False),
    ]


def test_zero_installments_fall_into_the_last_band(spark):
    expected = {
        None: "Unknown",
        0: "7+ Installments",
        1: "Single Payment",
        3: "2-3 Installments",
        4: "4-6 Installments",
        6: "4-6 Installments",
        7: "7+ Installments",
    }
    payments = [("o", 1, " ", count) for count in expected]
    staged_df = build_model(spark, raw_payments=payments)["stg_payments"]
    assert (
        collect_by_key(staged_df, "payment_installments", "installment_band")
        == expected
    )
    assert set(collect_rows(staged_df, "payment_type")) == {("unknown",)}


def test_sentiment_is_derived_from_score_and_comment_flag_ignores_title(spark):
    messages = {None: None, 2: " ", 3: "\n", 4: "", 10: "ok"}
    reviews = [
        ("r", "o", score, "a title", message) for score, message in messages.items()
    ]
    staged_df = build_model(spark, raw_reviews=reviews)["stg_reviews"]
    assert collect_by_key(
        staged_df, "review_score", "review_sentiment", "has_review_comment"
    ) == {
        None: ("Unknown", False),
        2: ("Negative", False),
        3: ("Neutral", True),
        4: ("Positive", False),
        10: ("Positive", True),
    }


def test_zip_prefix_uses_min_city_and_state_before_normalization(spark):
    points = [
        (1, 1, None, " z", "sp"),
        (1, 2, 5, "a", "rj"),
        (None, None, None, None, None),
    ]
    assert collect_rows(
        build_model(spark, raw_geolocation=points)["stg_geolocation"]
    ) == [
        (None, None, None, None, None, 1),
        (1, "Z", "RJ", 1.5, 5.0, 2),
    ]
