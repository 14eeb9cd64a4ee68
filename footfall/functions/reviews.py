"""Column expressions for cleaning and aggregating review and business listing fields."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract, substring, when


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"CASE WHEN abs({column}) < double('inf') THEN {column} END")


def parse_review_month(column: str = "date") -> Column:
    """Return ``yyyy-MM`` if the string starts with a valid date, otherwise null."""
    date_prefix = regexp_extract(column, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    return when(date_prefix.try_cast("date").isNotNull(), substring(column, 1, 7))


def date_sort_key(column: str = "date") -> Column:
    """Build a key to sort versions by date. Nulls and values with no leading digit tie lowest."""
    return expr(f"CASE WHEN {column} RLIKE '^[0-9]' THEN {column} ELSE '' END")


def normalize_state_code(column: str = "state") -> Column:
    """Trim and uppercase the state code, returning null if the result is empty."""
    return expr(f"nullif(upper(trim({column})), '')")


def build_review_aggregates(text_length: str = "length(text)") -> list[Column]:
    """Build the shared report aggregates: total, useful and five-star counts, max text length."""
    return [
        expr("count(*) AS n_reviews"),
        expr("count_if(useful > 0) AS n_review_useful"),
        expr("count_if(stars = 5) AS n_review_5_star"),
        expr(f"max({text_length}) AS n_characters"),
    ]


def explode_entity_ids() -> Column:
    """Unpivot each row into two ``(kind, id)`` rows, one for the user and one for the business."""
    return expr("stack(2, 'user', user_id, 'business', business_id) AS (kind, id)")
