"""Normalisation of the few text values that are not compared exactly as stored."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalise_email(email: Column | str) -> Column:
    """Trim and lowercase an email address, returning null if the result is empty."""
    return null_if_empty(ascii_lower(F.trim(email)))


def extract_utm_source(query_string: Column | str) -> Column:
    """Extract the first `utm_source` parameter from a query string, lowercased but not URL-decoded."""
    pattern = r"(?:\A\??|&)utm_source=([^&]*)"
    return null_if_empty(ascii_lower(F.regexp_extract(query_string, pattern, 1)))
