"""Text output: request URLs and display figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search URL the crawler requests, with {page} and {keyword} placeholders.
DEFAULT_URL_TEMPLATE = "https://www.shop.test/catalog/?ajax=true&page={page}&q={keyword}"

NOT_AVAILABLE = "Not Available"


def form_encode(text: Column) -> Column:
    """HTML-form encoding of a query value.

    UTF-8 bytes, spaces as '+', and every character other than ASCII letters,
    digits and '-', '_', '.', '~' percent-encoded in upper-case hex.  Spark's
    url_encode follows the same form rules except that it keeps '*' and
    encodes '~', so those two are swapped back.
    """
    encoded = F.url_encode(text)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def fill_url_template(template: str, page: Column, keyword: Column) -> Column:
    """The template with {page} as a decimal number and {keyword} form-encoded."""
    return F.replace(F.replace(F.lit(template), F.lit("{page}"), page.cast("string")),
                     F.lit("{keyword}"), form_encode(keyword))


def figure_text(value: Column) -> Column:
    """'1,234,567.89' style text with two decimals; 'Not Available' for null."""
    return F.coalesce(F.format_number(value.cast("double"), 2), F.lit(NOT_AVAILABLE))
