"""Masking of personal data in user profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid mobile numbers: 11 digits whose first three are one of 130–139, 140, 141, 144–149,
# 150–153, 155–159, 162, 165–167, 170–178, 180–189, 190–193, 195–199.
PHONE_PATTERN = r"^1(3[0-9]|4[014-9]|5[0-35-9]|6[25-7]|7[0-8]|8[0-9]|9[0-35-9])[0-9]{8}\z"

# Valid e-mail: one or more of [A-Za-z0-9_-], '@', then two or more such labels joined by dots.
EMAIL_PATTERN = r"^[A-Za-z0-9_-]+@[A-Za-z0-9_-]+(\.[A-Za-z0-9_-]+)+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_name(name) -> Column:
    """First character (a whole code point) followed by '*'; null stays null."""
    name = _col(name)
    return F.concat(F.substring(name, 1, 1), F.lit("*"))


def mask_phone(phone) -> Column:
    """First three digits followed by '*' for a valid number, else null."""
    phone = _col(phone)
    return F.when(phone.rlike(PHONE_PATTERN), F.concat(F.substring(phone, 1, 3), F.lit("*")))


def mask_email(email) -> Column:
    """'*@' plus the domain for a valid address, else null."""
    email = _col(email)
    return F.when(email.rlike(EMAIL_PATTERN),
                  F.concat(F.lit("*@"), F.substring_index(email, "@", -1)))
