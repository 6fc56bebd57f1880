"""Deterministic identifiers derived from the data, stable across reruns and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_id(*parts: Column | str) -> Column:
    """Concatenate the parts into a hyphen-separated ID."""
    return F.concat_ws("-", *parts)


def stable_uuid(*parts: Column | str) -> Column:
    """Hash the parts with SHA-256 and format the first 128 bits as a UUID."""
    digest = F.sha2(composite_id(*parts), 256)
    return F.regexp_replace(
        digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
