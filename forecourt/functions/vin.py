"""Validation of 17-character North American vehicle identification numbers (49 CFR 565)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed letters, their transliteration values, and the positional checksum weights defined by the standard.
LETTERS = "ABCDEFGHJKLMNPRSTUVWXYZ"
LETTER_VALUES = "12345678123457923456789"
WEIGHTS = (8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2)
CHECK_CHARACTERS = "0123456789X"
CHECK_POSITION = 9

# Model-year codes start in 1980 and repeat every 30 years.
YEAR_CODES = "ABCDEFGHJKLMNPRSTVWXY123456789"
FIRST_CODED_YEAR = 1980
YEAR_POSITION = 10

_LETTERS_ANY_CASE = LETTERS + LETTERS.lower()
_VIN_PATTERN = rf"\A[0-9{_LETTERS_ANY_CASE}]{{{len(WEIGHTS)}}}\z"


def _check_character(vin: Column) -> Column:
    """Compute the expected check digit for a well-formed VIN."""
    digits = F.split(F.translate(vin, _LETTERS_ANY_CASE, LETTER_VALUES * 2), "")
    terms = F.zip_with(
        digits,
        F.lit(list(WEIGHTS)),
        lambda digit, weight: (F.ascii(digit) - ord("0")) * weight,
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.substring(F.lit(CHECK_CHARACTERS), checksum % len(CHECK_CHARACTERS) + 1, 1)


def is_valid_vin(vin: Column) -> Column:
    """Validate the VIN's format and check digit; never returns null. A check digit of ``X`` must be uppercase."""
    check_digit_matches = F.substring(vin, CHECK_POSITION, 1) == _check_character(vin)
    return F.when(vin.rlike(_VIN_PATTERN), check_digit_matches).otherwise(False)


def vin_verdict(vin: Column) -> Column:
    """Return ``valid`` or the first failed check: ``missing``, ``length``, ``character`` or ``check_digit``."""
    return (
        F.when(vin.isNull() | (vin == ""), "missing")
        .when(F.length(vin) != len(WEIGHTS), "length")
        .when(~vin.rlike(_VIN_PATTERN), "character")
        .when(~is_valid_vin(vin), "check_digit")
        .otherwise("valid")
    )


def is_placeholder_vin(vin: Column) -> Column:
    """Check whether the VIN is a single repeated character, such as 17 zeros, which happens to pass the checksum."""
    return vin.rlike(r"(?i)\A(.)\1*+\z")


def identifying_vin(vin: Column) -> Column:
    """Return the uppercase VIN for use as a vehicle key, or null if it is invalid or a placeholder."""
    return F.when(is_valid_vin(vin) & ~is_placeholder_vin(vin), F.upper(vin))


def year_code_of_vin(vin: Column) -> Column:
    """Extract the model-year code from the VIN, in uppercase."""
    return F.upper(F.substring(vin, YEAR_POSITION, 1))


def year_code(year: Column) -> Column:
    """Return the VIN code for a model year, or null for years before ``FIRST_CODED_YEAR``."""
    position = (year - FIRST_CODED_YEAR) % len(YEAR_CODES) + 1
    return F.when(year >= FIRST_CODED_YEAR, F.substring(F.lit(YEAR_CODES), position, 1))
