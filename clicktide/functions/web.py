"""Column expressions for parsing and classifying URLs, referrers and user agents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktide.functions.text import ascii_lower

DIRECT_SOURCE = "(direct)"

# User agent keywords that identify the device type, in priority order.
DEVICE_KEYWORDS = ("bot", "tablet", "mobile")


def funnel_step(url: Column, steps: Iterable[tuple[int, str]]) -> Column:
    """Return the highest step number whose substring occurs in the URL; null if none matches."""
    return F.coalesce(
        *[
            F.when(url.contains(substring), step_no)
            for step_no, substring in sorted(steps, reverse=True)
        ]
    )


def is_checkout(url: Column) -> Column:
    """Check whether the URL is a checkout page."""
    return url.contains("/checkout")


def is_cart(url: Column) -> Column:
    """Check whether the URL is a cart page, excluding checkout pages."""
    return url.contains("/cart") & ~is_checkout(url)


def is_product_page(url: Column) -> Column:
    """Check whether the URL has the exact form ``/products/CATEGORY/NAME``."""
    return url.startswith("/products/") & url.rlike(r"\A/products/[^/?#]+/[^/?#]+\z")


def path_segments(url: Column) -> Column:
    """Split a URL into non-empty path segments, ignoring the query string and fragment."""
    path = F.substring_index(F.substring_index(url, "?", 1), "#", 1)
    return F.array_remove(F.split(path, "/"), "")


def external_referrer_host(referrer: Column, own_host: str) -> Column:
    """Extract the lowercased referrer host; null if it is missing or equals ``own_host``."""
    host = ascii_lower(F.regexp_extract(referrer, r"://([^/:?#]*)", 1))
    external_host = F.get(
        F.array_remove(F.array_remove(F.array(host), ""), own_host), 0
    )
    # Most referrers are internal, so a prefix check lets them skip the regex.
    return F.when(~referrer.startswith(f"https://{own_host}/"), external_host)


def classify_device(user_agent: Column) -> Column:
    """Classify as ``bot``, ``tablet``, ``mobile`` or ``desktop``; ``unknown`` if null or empty."""
    device_type = F.when(user_agent.isNull() | (user_agent == ""), "unknown")
    for keyword in DEVICE_KEYWORDS:
        device_type = device_type.when(user_agent.rlike(f"(?i){keyword}"), keyword)
    return device_type.otherwise("desktop")
