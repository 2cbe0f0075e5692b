"""PII masking expressions. All masks preserve nulls."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

Mask = Callable[[Column], Column]

# Placeholders for the masked parts of names and phone numbers, and the length of the truncated email hash.
NAME_PLACEHOLDER = "***"
PHONE_PLACEHOLDER = "XXXXX"
EMAIL_HASH_DIGITS = 12


def _normalize_whitespace(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def mask_name(name: Column) -> Column:
    """Mask all but the initial of each word: `Ada King` becomes `A*** K***`."""
    return F.regexp_replace(
        _normalize_whitespace(name), "([^ ])[^ ]*", "$1" + NAME_PLACEHOLDER
    )


def mask_phone(phone: Column) -> Column:
    """Keep the dialling prefix and mask the remaining groups. A number without spaces is fully masked."""
    return F.regexp_replace(
        _normalize_whitespace(phone), r"(?<= )[^ ]+|\A[^ ]+\z", PHONE_PLACEHOLDER
    )


def mask_email(email: Column, salt: str = "") -> Column:
    """Replace the part before the first `@` with a truncated SHA-256 digest and keep the domain.

    This is pseudonymisation: equal addresses stay equal, and without a secret salt they can be guessed.
    """
    digest = F.sha2(F.concat(F.lit(salt), F.substring_index(email, "@", 1)), 256)
    domain = F.regexp_replace(email, r"\A[^@]*@?", "")
    return F.concat(F.substring(digest, 1, EMAIL_HASH_DIGITS), F.lit("@"), domain)


def standard_masks(salt: str = "") -> dict[str, Mask]:
    """Return the masking function for each PII type that a schema can declare."""
    return {
        "name": mask_name,
        "email": partial(mask_email, salt=salt),
        "phone": mask_phone,
    }
