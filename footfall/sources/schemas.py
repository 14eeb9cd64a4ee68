"""Explicit schemas for the review site's tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_FLOAT, _DOUBLE = FloatType(), DoubleType()
_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


REVIEW = _build_schema(
    review_id=_STRING,
    user_id=_STRING,
    business_id=_STRING,
    stars=_DOUBLE,
    useful=_INT,
    funny=_INT,
    cool=_INT,
    text=_STRING,
    date=_STRING,
)
BUSINESS = _build_schema(
    business_id=_STRING,
    name=_STRING,
    address=_STRING,
    city=_STRING,
    state=_STRING,
    postal_code=_STRING,
    latitude=_FLOAT,
    longitude=_FLOAT,
    stars=_FLOAT,
    review_count=_INT,
    is_open=_INT,
    attributes=_build_schema(price_range=_STRING, takes_cards=_STRING, wifi=_STRING),
    categories=ArrayType(_STRING),
    hours=_build_schema(**dict.fromkeys(_WEEKDAYS, _STRING)),
)
PAIR = _build_schema(user_id=_STRING, business_id=_STRING)
RATING = _build_schema(user_id=_STRING, business_id=_STRING, stars=_DOUBLE)
WATCHED_SET = _build_schema(set_id=_LONG, business_ids=ArrayType(_STRING))
LINE = _build_schema(line_id=_LONG, file_name=_STRING, line=_STRING)

# Composite key that identifies a visit or a rating.
PAIR_KEY = PAIR.fieldNames()

TABLE_SCHEMAS = {
    "reviews": REVIEW,
    "businesses": BUSINESS,
    "visits": PAIR,
    "basket_pairs": PAIR,
    "interactions": PAIR,
    "ratings_train": RATING,
    "ratings_val": RATING,
    "watched_sets": WATCHED_SET,
    "review_lines": LINE,
    "business_lines": LINE,
    "rating_lines": LINE,
}
