"""Column masks and row-visibility predicates for shared customer data.

These compute protected datasets; they are not an access-control boundary,
since anyone who can read the underlying files can bypass them.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def mask_email(email: str | Column) -> Column:
    """``'***@'`` followed by the text between the first and second ``@``.

    ``a@b.c`` gives ``***@b.c``, ``a@b@c`` gives ``***@b``, ``a@`` gives
    ``***@``; an address without ``@`` or a null address gives null.
    """
    c = F.col(email) if isinstance(email, str) else email
    return F.concat(F.lit("***@"), F.get(F.split(c, "@", -1), 1))


def viewer_allowed(allowed: list[str], viewer: str | None = None) -> Column:
    """True when the viewer (default: the session user) is on the allow-list.

    The comparison is exact; the result does not depend on any row.
    """
    who = F.current_user() if viewer is None else F.lit(viewer)
    if not allowed:
        return F.lit(False)
    return who.isin(list(allowed))


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_sql_functions(
    spark: SparkSession,
    allowed: list[str],
    viewer: str | None = None,
    prefix: str = "",
) -> tuple[str, str]:
    """Register ``mask_email(email)`` and ``risk_team_filter()`` as SQL functions.

    They are temporary functions of the session, usable in views and SQL.
    Returns the two function names.
    """
    mask_name = f"{prefix}mask_email"
    filter_name = f"{prefix}risk_team_filter"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {mask_name}(email STRING) RETURNS STRING "
        "RETURN concat('***@', get(split(email, '@', -1), 1))"
    )
    who = "current_user()" if viewer is None else _sql_string(viewer)
    members = ", ".join(_sql_string(a) for a in allowed) or "NULL"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {filter_name}() RETURNS BOOLEAN "
        f"RETURN coalesce({who} IN ({members}), false)"
    )
    return mask_name, filter_name
