"""Parse the raw replies landed from the club servers."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

from tillgate.operators.keys import skew_aware_join
from tillgate.schemas import RAW_VISIT_COLUMNS

FEEDS = ("visits", "sales", "refunds")
REQUEST_KEY = ["feed", "club_id", "day"]
HTTP_OK = 200

# A random JSON key that will not collide with any key in a reply body.
_END_SENTINEL = f"end_{uuid4().hex}"

# Matches a key's closing quote and a number with a fraction or exponent, except in amount fields.
_NUMERIC_TEXT_FIELD_PATTERN = (
    r'"(?=\s*+:\s*+-?\d++[.eE])(?<=[^\\\s,:\[{]")'
    r'(?<!"(?:total_amount|total_discount|payment_amount|count|discount|price|total)")'
    r"\s*+:\s*+(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}])"
)


def with_records(replies: DataFrame, record_type: str) -> DataFrame:
    """Parse each body into ``records``, an array of ``record_type``; flag errors in ``trouble``.

    ``trouble`` is 'failed' for an error status, 'malformed' for invalid JSON or a missing array,
    and 'empty' for a day with no sales or refunds, which a server also returns while its database
    is being updated. Only valid replies contain records.
    """
    array_type = f"array<{record_type}>"
    is_visits = col("feed") == "visits"

    # Quote numbers in text fields to preserve them as sent; each parser would reformat them.
    body = when(
        col("status") == HTTP_OK,
        regexp_replace("body", _NUMERIC_TEXT_FIELD_PATTERN, '":"$1"'),
    )
    # The parsers ignore trailing content, so wrap the body in an array followed by a sentinel. The
    # body is exactly one JSON value if the sentinel is the second element.
    wrapped_json = concat(
        lit(f'{{"{_END_SENTINEL}":['), body, lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    envelope_type = f"struct<Parameters: {array_type}, data: {array_type}, {_END_SENTINEL}: boolean>"
    parsed = from_json(
        wrapped_json,
        f"{_END_SENTINEL} array<{envelope_type}>, misfit string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "misfit"},
    )
    # from_json discards the whole array if one element does not match the schema. The variant
    # parser takes twice as long, but it loses only that element and still rejects invalid syntax.
    fallback = try_variant_get(
        try_parse_json(wrapped_json), f"$.{_END_SENTINEL}", f"array<{envelope_type}>"
    )
    elements = when(
        col("_parsed.misfit").isNull(), col("_parsed")[_END_SENTINEL]
    ).otherwise(fallback)
    envelope, sentinel = (get("_listed", index) for index in (0, 1))
    records = when(is_visits, envelope["Parameters"]).otherwise(envelope["data"])

    error_reason = (
        when(col("status") != HTTP_OK, "failed")
        .when(col("records").isNull(), "malformed")
        .when(~is_visits & (size("records") == 0), "empty")
    )
    return (
        replies.withColumn("_parsed", parsed)
        .withColumn("_listed", elements)
        .withColumn("records", when(sentinel[_END_SENTINEL], records))
        .withColumn("trouble", error_reason)
        .drop("_parsed", "_listed")
    )


def inspect_replies(replies: DataFrame) -> DataFrame:
    """Return replies from known feeds with their ``trouble`` and a count of their ``records``."""
    known_replies = replies.filter(col("feed").isin(*FEEDS))
    parsed = with_records(known_replies, "struct<unread: string>")
    return parsed.withColumn("records", array_size("records")).drop("body")


def explode_records(replies: DataFrame, record_type: str) -> DataFrame:
    """Return one row per ``record`` with its ``position``, and one per reply with no records.

    This yields both the data and the status of every reply in a single pass over the bodies.
    ``body`` is retained only where ``trouble`` is set.
    """
    return (
        with_records(replies, record_type)
        .withColumn("body", when(col("trouble").isNotNull(), col("body")))
        .select("*", posexplode_outer("records").alias("position", "record"))
        .withColumn("is_record", col("record").isNotNull())
        .drop("records")
    )


def decode_visits(replies: DataFrame) -> DataFrame:
    """Apply ``explode_records`` to the visit feed and flatten the raw fields into columns.

    ``club_id`` remains the requested club; the record's own value becomes ``stated_club_id``.
    """
    record_type = (
        f"struct<{', '.join(f'{name}: string' for name in RAW_VISIT_COLUMNS)}>"
    )
    fields = {name: col("record")[name] for name in RAW_VISIT_COLUMNS}
    fields["stated_club_id"] = fields.pop("club_id")
    fields["duration_min"] = fields["duration_min"].try_cast("double")
    return explode_records(replies, record_type).withColumns(fields).drop("record")


def is_first_row_of_reply() -> Column:
    """Return a predicate that selects exactly one row per reply from exploded records."""
    return col("position").isNull() | (col("position") == 0)


def find_problem_replies(replies: DataFrame) -> DataFrame:
    """Return problem replies, flagged ``recovered`` if the same request has a later valid reply."""
    valid_replies = replies.filter(col("trouble").isNull())
    latest_valid = valid_replies.groupBy(*REQUEST_KEY).agg(
        F.max("reply_id").alias("last_sound")
    )
    recovered = coalesce(col("last_sound") > col("reply_id"), lit(False))
    return skew_aware_join(
        replies.filter(col("trouble").isNotNull()), latest_valid, REQUEST_KEY
    ).select(
        "reply_id",
        *REQUEST_KEY,
        "status",
        col("trouble").alias("reason"),
        recovered.alias("recovered"),
    )
