"""Masking expressions for personal data.

Masking is a projection, not access control: anyone who can read the files
can read the values. Readers holding a privileged role see values unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Roles that see personal data unmasked.
PRIVILEGED_ROLES = ("COMPLIANCE_ROLE", "ADMIN_ROLE")

# Replacement text for masked string values (NULLs are masked too).
MASK_TEXT = "***MASKED***"


def is_privileged(roles: Iterable[str] | str) -> bool:
    roles = [roles] if isinstance(roles, str) else list(roles)
    return any(r.upper() in PRIVILEGED_ROLES for r in roles)


def privileged_role(role: Column) -> Column:
    """Column-level test, for plans that mask for several roles at once."""
    return F.upper(role).isin(*PRIVILEGED_ROLES)


def mask_string(c: Column, visible: Column | bool) -> Column:
    if isinstance(visible, bool):
        return c if visible else F.lit(MASK_TEXT)
    return F.when(visible, c).otherwise(F.lit(MASK_TEXT))


def mask_date(c: Column, visible: Column | bool) -> Column:
    """Keep only the year, as 1 January; NULL stays NULL."""
    truncated = F.trunc(c, "year")
    if isinstance(visible, bool):
        return c if visible else truncated
    return F.when(visible, c).otherwise(truncated)
