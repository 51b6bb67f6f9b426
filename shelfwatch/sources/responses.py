"""Landed search-result responses: triage and list-item extraction.

Every response body is parsed once into a VARIANT; the same parsed value
decides the response's outcome and feeds the list items, all in one narrow
stage (scan -> parse -> explode -> project) with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = "ok"
REQUEST_ERROR = "request_error"
HTTP_ERROR = "http_error"
NO_CONTENT_TYPE = "no_content_type"
RATE_LIMITED = "rate_limited"
BAD_JSON = "bad_json"
BAD_SHAPE = "bad_shape"

# List-item fields read from a page, and the column each becomes as raw text.
TEXT_FIELDS = [
    ("itemId", "item_id"),
    ("price", "price"),
    ("itemSoldCntShow", "sold_text"),
    ("name", "name"),
    ("discount", "discount_text"),
    ("ratingScore", "rating_text"),
    ("review", "review_text"),
]


def with_parsed_body(responses: DataFrame, out: str = "_parsed") -> DataFrame:
    """Add the body as the first element of a VARIANT array; null when absent or not valid JSON.

    The parser stops after the first value, so text behind it would go unnoticed.  The body
    is therefore followed by its own hash: only if the array ends with that hash and nothing
    else stands between them is the body one JSON value.  Of a repeated key the last value
    counts if the session sets ``spark.sql.variant.allowDuplicateKeys`` (see
    :data:`shelfwatch.session.RECOMMENDED_CONF`); else such a body is not valid.
    """
    seal = F.xxhash64("body")
    framed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(","), seal.cast("string"), F.lit("]")))
    alone = (F.try_variant_get(F.col(out), "$[1]", "bigint") == seal) & F.try_variant_get(F.col(out), "$[2]", "variant").isNull()
    return responses.withColumn(out, framed).withColumn(out, F.when(alone, F.col(out)))


def list_items(parsed: Column) -> Column:
    """The array at mods.listItems; null when the document has another shape."""
    return F.try_variant_get(parsed, "$[0].mods.listItems", "array<variant>")


def outcome(parsed: Column, items: Column) -> Column:
    """Why a response can or cannot yield listings; the first rule that applies wins."""
    return (F.when(F.col("status").isNull() | F.col("error").isNotNull(), F.lit(REQUEST_ERROR))
            .when(F.col("status") != 200, F.lit(HTTP_ERROR))
            .when(F.col("content_type").isNull(), F.lit(NO_CONTENT_TYPE))
            .when(F.col("content_type").startswith("text/html"), F.lit(RATE_LIMITED))
            .when(parsed.isNull(), F.lit(BAD_JSON))
            .when(items.isNull(), F.lit(BAD_SHAPE))
            .otherwise(F.lit(OK)))


def _judged(responses: DataFrame) -> DataFrame:
    """Every response with its ``outcome``, and ``_items``: its list if it is usable.

    Each value is a column of its own select, so that no body is parsed more than once.
    """
    listed = with_parsed_body(responses).withColumn("_items", list_items(F.col("_parsed")))
    judged = listed.withColumn("outcome", outcome(F.col("_parsed"), F.col("_items"))).drop("_parsed")
    return judged.withColumn("_items", F.when(F.col("outcome") == OK, F.col("_items")))


def triage(responses: DataFrame) -> DataFrame:
    """Every stored response with its outcome, and the list length of usable ones."""
    return _judged(responses).withColumn("n_items", F.size("_items")).select(
        *responses.columns, "outcome", F.when(F.col("outcome") == OK, F.col("n_items")).cast("int").alias("n_items"))


def outcomes_by_day(triaged: DataFrame) -> DataFrame:
    """Responses and list items per crawl day, keyword and outcome."""
    return (triaged.groupBy("run_date", "category", "outcome")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("items")))


def item_elements(responses: DataFrame, keep: list[str] | None = None, every: bool = False) -> DataFrame:
    """One row per list item of every usable response: ``slot`` and the element ``_e``.

    A response stored twice yields its items twice.  ``keep`` lists the
    response columns carried along (default: identity and order columns).
    The list is a column before the explode, so each body is parsed once however many
    items it has.  With ``every``, a response without items has a row too, with null slot,
    and all rows carry the ``outcome`` and ``n_items`` of theirs.
    """
    keep = keep or ["response_id", "run_date", "fetched_at", "position", "category", "page"]
    judged = _judged(responses)
    if every:
        sized = judged.select(*keep, "outcome", "_items",
                              F.when(F.col("outcome") == OK, F.size("_items")).alias("n_items"))
        rows = sized.select(*keep, "outcome", "n_items", F.posexplode_outer("_items").alias("slot", "_e"))
    else:
        rows = judged.select(*keep, F.posexplode("_items").alias("slot", "_e"))
    return rows.withColumn("slot", F.col("slot").cast("int"))


def field_text(field: str) -> Column:
    """A list-item field as text: strings as given, numbers in shortest decimal form."""
    return F.try_variant_get(F.col("_e"), f"$.{field}", "string")


def field_json(field: str) -> Column:
    """A list-item field's JSON text; null when the field is absent."""
    return F.to_json(F.try_variant_get(F.col("_e"), f"$.{field}", "variant"))


def field_is_string(field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(F.col("_e"), f"$.{field}", "variant")) == "STRING"


def raw_fields(elements: DataFrame) -> DataFrame:
    """The list items' fields as raw text, before any cleaning."""
    return elements.select(
        "response_id", "slot", F.col("run_date").alias("date"), "category",
        *[field_text(src).alias(dst) for src, dst in TEXT_FIELDS[:4]],
        F.try_variant_get(F.col("_e"), "$.inStock", "boolean").alias("instock"),
        *[field_text(src).alias(dst) for src, dst in TEXT_FIELDS[4:]],
    )
