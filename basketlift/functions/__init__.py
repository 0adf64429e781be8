"""Column expressions shared by the operators."""

from basketlift.functions.columns import (
    PRODUCT_CODE_PATTERN,
    is_anonymous,
    is_cancellation,
    is_not_positive,
    is_product_code,
    normalize_name,
    whole_days,
    hash_order_key,
    rule_score_expr,
    category_of,
)
