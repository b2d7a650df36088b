"""Checksum and range validators that filter false positives out of identifier pattern matches."""

import ipaddress
import re

# IBAN length by country code, for the most common countries.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "BG": 22,
    "CH": 21,
    "CZ": 24,
    "DE": 22,
    "DK": 18,
    "EE": 20,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "GR": 27,
    "HR": 21,
    "HU": 28,
    "IE": 22,
    "IT": 27,
    "LT": 20,
    "LU": 20,
    "LV": 21,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "RO": 24,
    "SE": 24,
    "SI": 19,
    "SK": 24,
    "TR": 26,
}

# Check letters for Spanish identity numbers (DNI), indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    undoubled_sum = sum(map(int, digits[::-2]))
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (undoubled_sum + doubled_sum) % 10 == 0


def is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def is_international_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15


def is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(value: str) -> bool:
    """Return whether the value is a valid IPv6 address with at least two decimal digits.

    Matches without digits, like ``abc::def``, are more often identifiers in source code.
    """
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(extract_digits(value)) > 1


def is_iban(value: str) -> bool:
    """Validate an IBAN's length (for known countries) and its ISO 7064 mod 97-10 checksum.

    With the first four characters moved to the end, the remainder must be 1.
    """
    compact = value.replace(" ", "")
    if len(compact) != IBAN_LENGTHS.get(compact[:2], len(compact)):
        return False
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def is_us_social_security(value: str) -> bool:
    """Validate a US SSN by rejecting ranges that are never issued, as it has no check digit."""
    area, group, serial = map(int, value.split("-"))
    return area not in (0, 666) and area < 900 and group > 0 and serial > 0


def is_french_social_security(value: str) -> bool:
    number, check_digits = divmod(int(extract_digits(value)), 100)
    return check_digits == 97 - number % 97


def is_spanish_identity(value: str) -> bool:
    return _DNI_LETTERS[int(extract_digits(value)) % 23] == value[-1]
