"""Plain SQL equivalents of the queries in :mod:`.deliveries`."""

from footfall.queries.reviews_sql import STATE_POSITION
from footfall.sources import schemas

_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"
_DATE_SORT_KEY = "CASE WHEN date[1] BETWEEN '0' AND '9' THEN date ELSE '' END"


def _json_string(path: str) -> str:
    return f"CASE WHEN json_type(record, '$.{path}') = 'VARCHAR' THEN record ->> '$.{path}' END"


def _json_number(path: str, sql_type: str, json_types: str = _NUMBER_TYPES) -> str:
    value = f"try_cast(record ->> '$.{path}' AS {sql_type})"
    return f"CASE WHEN json_type(record, '$.{path}') IN {json_types} THEN {value} END"


def _json_string_columns(*names: str) -> str:
    return ", ".join(f'{_json_string(name)} AS "{name}"' for name in names)


def _json_integer_columns(*names: str) -> str:
    integer_types = "('UBIGINT', 'BIGINT')"
    return ", ".join(
        f"{_json_number(name, 'INT', integer_types)} AS {name}" for name in names
    )


def _json_struct_column(name: str) -> str:
    fields = schemas.BUSINESS[name].dataType.names
    field_exprs = ", ".join(
        f"'{field}': {_json_string(f'{name}.{field}')}" for field in fields
    )
    return f"CASE WHEN json_type(record, '$.{name}') = 'OBJECT' THEN {{{field_exprs}}} END AS {name}"


def _parse_json_objects(table: str) -> str:
    return f"""(
        SELECT line_id, line, CASE WHEN json_type(value) = 'OBJECT' THEN value END AS record
        FROM (SELECT *, try_cast(line AS JSON) AS value FROM {table})
    )"""


def _select_ingest_status(parsed_lines: str, columns: list[str]) -> str:
    fields = ", ".join(
        f"CASE WHEN status = 'ok' THEN {name} END AS {name}" for name in columns
    )
    return f"SELECT line_id, status, {fields} FROM {parsed_lines}"


_REVIEW_LINES = f"""(
    SELECT line_id, line, {_json_string_columns("review_id", "user_id", "business_id", "text", "date")},
           {_json_number("stars", "DOUBLE")} AS stars, {_json_integer_columns("useful", "funny", "cool")},
           CASE WHEN record IS NULL THEN 'malformed'
                WHEN review_id IS NULL OR user_id IS NULL OR business_id IS NULL THEN 'missing_id'
                WHEN stars BETWEEN 1 AND 5 THEN 'ok' ELSE 'bad_stars' END AS status
    FROM {_parse_json_objects("review_lines")}
)"""

_BUSINESS_LINES = f"""(
    SELECT line_id, {_json_string_columns("business_id", "name", "address", "city", "state", "postal_code")},
           {_json_number("latitude", "FLOAT")} AS latitude, {_json_number("longitude", "FLOAT")} AS longitude,
           {_json_number("stars", "FLOAT")} AS stars, {_json_integer_columns("review_count", "is_open")},
           {_json_struct_column("attributes")}, {_json_struct_column("hours")},
           CASE WHEN json_type(record, '$.categories') = 'ARRAY' THEN
               [CASE WHEN json_type(entry) = 'VARCHAR' THEN (entry ->> '$') END
                FOR entry IN json_extract(record, '$.categories[*]')] END AS categories,
           CASE WHEN record IS NULL THEN 'malformed'
                WHEN business_id IS NULL THEN 'missing_id' ELSE 'ok' END AS status
    FROM {_parse_json_objects("business_lines")}
)"""

_RATING_LINES = r"""(
    SELECT line_id, file_name, line, string_split(line, ',') AS fields,
           trim(fields[1], ' ') AS user_id, trim(fields[2], ' ') AS business_id,
           CASE WHEN regexp_full_match(fields[3], ' *[0-9]+(\.[0-9]+)? *')
                THEN try_cast(fields[3] AS DOUBLE) END AS stars,
           CASE WHEN len(fields) != 3 THEN 'bad_field_count'
                WHEN user_id = '' OR business_id = '' THEN 'missing_id'
                WHEN stars BETWEEN 1 AND 5 THEN 'ok' ELSE 'bad_stars' END AS status
    FROM rating_lines
)"""

VALID_REVIEW_LINES = f"(FROM {_REVIEW_LINES} WHERE status = 'ok')"
VALID_RATING_LINES = f"(FROM {_RATING_LINES} WHERE status = 'ok')"

_LATEST_LISTINGS = f"""(
    FROM {_BUSINESS_LINES} WHERE status = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY business_id)
)"""

REVIEW_JSON_INGEST = _select_ingest_status(_REVIEW_LINES, schemas.REVIEW.names)

BUSINESS_JSON_INGEST = _select_ingest_status(_BUSINESS_LINES, schemas.BUSINESS.names)

RATING_CSV_INGEST = _select_ingest_status(
    f"""(
        SELECT * REPLACE (CASE WHEN line = arg_min(line, line_id) OVER (PARTITION BY file_name)
                               THEN 'header' ELSE status END AS status)
        FROM {_RATING_LINES}
    )""",
    schemas.RATING.names,
)

REVIEW_UPSERT = f"""
    SELECT review_id, user_id, business_id, stars, text, date,
           CASE WHEN line_id IS NULL THEN 'kept'
                WHEN review_id IN (SELECT review_id FROM reviews) THEN 'updated'
                ELSE 'inserted' END AS change
    FROM (FROM reviews UNION ALL BY NAME FROM {VALID_REVIEW_LINES})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY review_id ORDER BY {_DATE_SORT_KEY} DESC, line_id DESC NULLS LAST)
"""

BUSINESS_UPSERT = f"""
    SELECT business_id, line.name, line.city, line.state, line.is_open, line.categories,
           listed.state AS previous_state,
           CASE WHEN listed.business_id IS NULL THEN 'inserted' ELSE 'updated' END AS change
    FROM {_LATEST_LISTINGS} line LEFT JOIN businesses listed USING (business_id)
    UNION ALL
    SELECT business_id, name, city, state, is_open, categories, state, 'kept'
    FROM businesses ANTI JOIN {_LATEST_LISTINGS} USING (business_id)
"""

RATING_UPSERT = f"""
    WITH earlier AS (
        SELECT user_id, business_id, max(stars) AS previous_stars FROM ratings_train
        WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5 GROUP BY ALL
    ), delivered AS (
        SELECT user_id, business_id, arg_max(stars, line_id) AS new_stars
        FROM {VALID_RATING_LINES} GROUP BY ALL
    )
    SELECT user_id, business_id, coalesce(new_stars, previous_stars) AS stars, previous_stars,
           CASE WHEN previous_stars IS NULL THEN 'inserted'
                WHEN stars != previous_stars THEN 'updated' ELSE 'kept' END AS change
    FROM earlier FULL JOIN delivered USING (user_id, business_id)
"""

STATE_RANKING_REFRESH = f"""
    WITH counted AS (
        SELECT business_id, stars, false AS is_added FROM reviews WHERE isfinite(stars)
        UNION ALL
        SELECT business_id, stars, true FROM {VALID_REVIEW_LINES} ANTI JOIN reviews USING (review_id)
        QUALIFY line_id = max(line_id) OVER (PARTITION BY review_id)
    )
    SELECT {STATE_POSITION} AS position, state, count(*) AS n_reviews,
           count(*) FILTER (is_added) AS n_added, avg(stars) AS stars
    FROM counted JOIN ({BUSINESS_UPSERT}) USING (business_id) GROUP BY state
"""

STATE_BASKET_EXPORT = """
    SELECT DISTINCT upper(trim(state, ' ')) AS state, user_id, business_id
    FROM reviews JOIN businesses USING (business_id)
    WHERE trim(state, ' ') != '' AND user_id IS NOT NULL
"""

LATEST_RATINGS_EXPORT = f"""
    SELECT user_id, business_id, stars, review_id, count(*) OVER pair AS n_reviews
    FROM (SELECT DISTINCT * FROM reviews)
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
    WINDOW pair AS (PARTITION BY user_id, business_id)
    QUALIFY row_number() OVER (pair ORDER BY {_DATE_SORT_KEY} DESC, review_id DESC) = 1
"""
