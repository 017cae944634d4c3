"""Parse numbers and dates from strings, returning null for invalid input.

Spark's casts alone are too permissive: they accept "1d", "0x1p3", "NaN", "2024-2" and surrounding
whitespace. These functions take and return SQL expression strings, so they also work inside SQL
lambdas and a large expression reaches the JVM in one call.
"""


def number_from(text: str) -> str:
    """Build SQL to parse a finite decimal number with optional sign and exponent as a double."""
    # Boundary checks catch whitespace, suffixes and words in half the time of a regex.
    has_valid_ends = f"{text} >= '+' AND right({text}, 1) BETWEEN '.' AND '9'"
    is_hexadecimal = f"(contains({text}, 'x') OR contains({text}, 'X'))"
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    parsed = f"nanvl(try_cast({text} AS DOUBLE) % double('inf'), NULL)"
    return f"if({has_valid_ends} AND NOT {is_hexadecimal}, {parsed}, NULL)"


def integer_from(text: str) -> str:
    """Build SQL to parse a 64-bit integer with no decimal point or exponent."""
    return rf"if({text} RLIKE r'\A[+-]?[0-9]+\z', try_cast({text} AS BIGINT), NULL)"


def day_from(text: str) -> str:
    """Build SQL to parse a valid calendar date in `yyyy-MM-dd` format."""
    pattern = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    return f"if({text} RLIKE r'{pattern}', try_cast({text} AS DATE), NULL)"


def is_unparseable(text: str, parsed: str) -> str:
    """Build a SQL predicate that is true when a non-null input failed to parse."""
    return f"({text} IS NOT NULL AND {parsed} IS NULL)"
