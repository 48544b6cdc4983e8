"""Access-control state and audits derived from the platform's audit log.

Grants, revokes, group membership and sharing events are resolved as
"latest event wins" per (principal, object, privilege), per (group,
member) and per (share, recipient), ordered by (timestamp, event_id).
These are descriptive datasets built from the log, not enforcement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.operators.joins import spread_join

# Privileges that ALL PRIVILEGES stands for.
ALL_PRIVILEGES = ["SELECT", "USAGE", "MODIFY"]
PUBLIC = "PUBLIC"


def apply_masks(df: DataFrame, masks: dict) -> DataFrame:
    """The same rows with each named column replaced by its mask expression.

    ``masks`` maps a column name to a function from that column to its
    masked value, for example ``{"email": mask_email}``.
    """
    return df.withColumns({name: fn(F.col(name)) for name, fn in masks.items()})


def apply_row_filter(df: DataFrame, predicate: F.Column) -> DataFrame:
    """The rows a viewer may see; ``predicate`` may ignore the rows entirely."""
    return df.filter(predicate)


def _succeeded(audit: DataFrame) -> DataFrame:
    return audit.filter(F.col("response_status") == 200)


def _latest(events: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key, the value of the event with the greatest (timestamp, event_id)."""
    order = F.struct(F.col("timestamp"), F.col("event_id"))
    return events.groupBy(*keys).agg(F.max_by(F.col(value), order).alias(value))


def privilege_events(audit: DataFrame) -> DataFrame:
    """(principal, object_name, privilege, is_grant, timestamp, event_id) per grant or revoke.

    ``GRANT`` takes its privilege from the request, ``GRANT_SELECT`` means
    SELECT and ``REVOKE`` removes; ALL PRIVILEGES expands to its three parts.
    """
    ok = _succeeded(audit).filter(F.col("action_name").isin("GRANT", "GRANT_SELECT", "REVOKE"))
    privilege = F.when(F.col("action_name") == "GRANT_SELECT", F.lit("SELECT")).otherwise(
        F.col("request_params.privilege")
    )
    expanded = F.when(privilege == "ALL PRIVILEGES", F.array(*[F.lit(p) for p in ALL_PRIVILEGES])).otherwise(
        F.array(privilege)
    )
    events = ok.select(
        F.col("request_params.principal").alias("principal"),
        "object_name",
        F.explode(expanded).alias("privilege"),
        (F.col("action_name") != "REVOKE").alias("is_grant"),
        "timestamp",
        "event_id",
    )
    return events.filter(
        F.col("principal").isNotNull() & F.col("object_name").isNotNull() & F.col("privilege").isNotNull()
    )


def held_privileges(audit: DataFrame) -> DataFrame:
    """(principal, object_name, privilege) currently granted to each principal."""
    latest = _latest(privilege_events(audit), ["principal", "object_name", "privilege"], "is_grant")
    return latest.filter("is_grant").drop("is_grant")


def membership_events(audit: DataFrame) -> DataFrame:
    """(group_name, member, is_member, timestamp, event_id) per addition or removal."""
    ok = _succeeded(audit).filter(F.col("action_name").isin("addPrincipalToGroup", "removePrincipalFromGroup"))
    return ok.select(
        F.col("request_params.group_name").alias("group_name"),
        F.col("request_params.principal").alias("member"),
        (F.col("action_name") == "addPrincipalToGroup").alias("is_member"),
        "timestamp",
        "event_id",
    ).filter(F.col("group_name").isNotNull() & F.col("member").isNotNull())


def group_members(audit: DataFrame) -> DataFrame:
    """(group_name, member) pairs whose latest membership event is an add."""
    return _latest(membership_events(audit), ["group_name", "member"], "is_member").filter("is_member").drop("is_member")


def known_users(audit: DataFrame) -> DataFrame:
    """Every principal named in a successful grant, revoke or membership event that is a user."""
    ok = _succeeded(audit).filter(
        F.col("action_name").isin("GRANT", "GRANT_SELECT", "REVOKE", "addPrincipalToGroup", "removePrincipalFromGroup")
    )
    principals = ok.select(F.col("request_params.principal").alias("user_name"))
    return principals.filter(F.col("user_name").contains("@")).distinct()


def effective_privileges(audit: DataFrame) -> DataFrame:
    """(user_name, object_name, privilege) held by each user.

    A user holds its own grants, those of the groups it currently belongs
    to, and PUBLIC's.  Every user is in PUBLIC and many may be in one group, so
    the holders of a grant are spread over several join tasks.
    """
    holders = known_users(audit).select(
        F.explode(F.array(F.col("user_name"), F.lit(PUBLIC))).alias("principal"), "user_name"
    ).unionByName(
        group_members(audit).filter(F.col("member").contains("@")).select(
            F.col("group_name").alias("principal"), F.col("member").alias("user_name")
        )
    )
    return spread_join(holders, held_privileges(audit), ["principal"]).select(
        "user_name", "object_name", "privilege"
    ).distinct()


def grant_audit(audit: DataFrame, pattern: str = "%GRANT%") -> DataFrame:
    """Audit events whose action name matches ``pattern`` (case-sensitive LIKE)."""
    return audit.filter(F.col("action_name").like(pattern)).select(
        "timestamp", "user_email", "action_name", "object_name"
    )


def sensitive_queries(history: DataFrame, obj: str = "customer_profiles", term: str = "ssn") -> DataFrame:
    """Queries on ``obj`` whose text contains ``term`` in any letter case."""
    return history.filter((F.col("object_name") == obj) & F.lower(F.col("query_text")).contains(term.lower()))


def share_entitlements(audit: DataFrame) -> DataFrame:
    """(share_name, recipient_name, identity, table_name) each recipient may receive.

    A grant must currently stand (latest GRANT_SHARE / REVOKE_SHARE), the
    recipient must have been created (its latest identity is used) and the
    table added to the share.
    """
    ok = _succeeded(audit)
    rp = "request_params"
    contents = (
        ok.filter(F.col("action_name") == "addTableToShare")
        .select(F.col(f"{rp}.share_name").alias("share_name"), F.col("object_name").alias("table_name"))
        .filter(F.col("share_name").isNotNull() & F.col("table_name").isNotNull())
        .distinct()
    )
    recipients = _latest(
        ok.filter(F.col("action_name") == "createRecipient").select(
            F.col(f"{rp}.recipient_name").alias("recipient_name"),
            F.col(f"{rp}.identity").alias("identity"),
            "timestamp",
            "event_id",
        ).filter(F.col("recipient_name").isNotNull()),
        ["recipient_name"],
        "identity",
    )
    grants = _latest(
        ok.filter(F.col("action_name").isin("GRANT_SHARE", "REVOKE_SHARE")).select(
            F.col(f"{rp}.share_name").alias("share_name"),
            F.col(f"{rp}.recipient_name").alias("recipient_name"),
            (F.col("action_name") == "GRANT_SHARE").alias("granted"),
            "timestamp",
            "event_id",
        ).filter(F.col("share_name").isNotNull() & F.col("recipient_name").isNotNull()),
        ["share_name", "recipient_name"],
        "granted",
    ).filter("granted")
    return (
        grants.join(recipients, "recipient_name")
        .join(contents, "share_name")
        .select("share_name", "recipient_name", "identity", "table_name")
    )
