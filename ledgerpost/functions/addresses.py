"""Email address validation and normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALID_EMAIL_PATTERN = (
    r"\A *[A-Za-z0-9._%+'-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++ *\z"
)


def has_address(email: Column) -> Column:
    """Check that the address is not null or empty. A single space passes: validation is left to the mail service."""
    return F.coalesce(email != "", F.lit(False))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def fits_header(text: Column) -> Column:
    """Check that the text is non-empty printable ASCII, which prevents email header injection."""
    return F.coalesce(text.rlike(r"\A[\x20-\x7E]+\z"), F.lit(False))


def normal_address(email: Column) -> Column:
    """Normalize an address by trimming spaces and lowercasing it."""
    return F.lower(F.trim(email))


def extract_domain(email: Column) -> Column:
    """Return the normalized domain after the last ``@``, or null if there is no ``@``."""
    return F.when(
        email.contains("@"), normal_address(F.substring_index(email, "@", -1))
    )


def split_addresses(email: Column) -> Column:
    """Split a comma- or semicolon-separated list into normalized addresses."""
    return F.filter(
        F.transform(F.split(email, "[,;]"), normal_address),
        lambda address: address.contains("@"),
    )


def classify_address(email: Column) -> Column:
    """Return the first matching category: ``absent``, ``control``, ``multiple``, ``valid`` or ``malformed``."""
    return (
        F.when(is_blank(email), "absent")
        .when(email.rlike(r"[\x00-\x1F\x7F]"), "control")
        .when(email.rlike("[,;]"), "multiple")
        .when(email.rlike(_VALID_EMAIL_PATTERN), "valid")
        .otherwise("malformed")
    )
