"""Who holds which privilege: audit queries over the permission log.

The log holds GRANT and REVOKE statements in ``seq`` order.  A grant is the
tuple (principal, privilege, object_type, object_name), compared exactly;
privilege names are opaque (``ALL PRIVILEGES`` implies nothing else).  The
verb is read trimmed and case-insensitively.  These queries report access;
they do not enforce it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import normalized_action
from ledgerline.operators.neighbours import with_neighbour

GRANT_KEY = ["principal", "privilege", "object_type", "object_name"]
GRANT_COLUMNS = GRANT_KEY + ["granted_seq", "granted_at"]


def _statements(grant_log: DataFrame) -> DataFrame:
    return grant_log.select(
        "seq", normalized_action("action").alias("action"), *GRANT_KEY, "logged_at"
    )


def current_grants(grant_log: DataFrame) -> DataFrame:
    """Grants whose latest statement is a GRANT, with the start of the holding.

    ``granted_seq`` is the first GRANT after the grant's last REVOKE (repeated
    grants do not move it).  Two aggregations with map-side combining: the
    first finds each grant's last verb and last revoke, the second the first
    grant after that revoke among the still-held grants.
    """
    st = _statements(grant_log)
    state = st.groupBy(*GRANT_KEY).agg(
        F.max_by("action", "seq").alias("_last"),
        F.max(F.when(F.col("action") == "REVOKE", F.col("seq"))).alias("_last_revoke"),
    )
    held = state.where(F.col("_last") == "GRANT").select(*GRANT_KEY, "_last_revoke")
    grants = st.where(F.col("action") == "GRANT").join(held, GRANT_KEY)
    start = grants.where(
        F.col("_last_revoke").isNull() | (F.col("seq") > F.col("_last_revoke"))
    ).groupBy(*GRANT_KEY).agg(F.min(F.struct("seq", "logged_at")).alias("_s"))
    return start.select(
        *GRANT_KEY,
        F.col("_s.seq").alias("granted_seq"),
        F.col("_s.logged_at").alias("granted_at"),
    )


def grants_as_of(grant_log: DataFrame, instant) -> DataFrame:
    """The grants held at ``instant`` (statements logged at or before it)."""
    return current_grants(grant_log.where(F.col("logged_at") <= F.lit(instant)))


def grants_on_object(grants: DataFrame) -> DataFrame:
    """Per (object, privilege): how many principals hold it, and which."""
    return grants.groupBy("object_type", "object_name", "privilege").agg(
        F.count_distinct("principal").alias("principals"),
        F.sort_array(F.collect_set("principal")).alias("principal_list"),
    )


def _memberships(group_members: DataFrame, directory_users: DataFrame) -> DataFrame:
    users = directory_users.select("user_name")
    return group_members.select("group_name", "user_name").distinct().join(users, "user_name", "left_semi")


def user_entitlements(
    grants: DataFrame, group_members: DataFrame, directory_users: DataFrame
) -> DataFrame:
    """Each directory user's grants, direct or through a group; users without any
    get one row with NULL privilege, object and ``via``."""
    users = directory_users.select("user_name")
    direct = grants.join(users, grants.principal == users.user_name).select(
        "user_name", "privilege", "object_type", "object_name", F.lit("direct").alias("via")
    )
    members = _memberships(group_members, directory_users)
    via_group = grants.join(members, grants.principal == members.group_name).select(
        "user_name", "privilege", "object_type", "object_name", F.col("group_name").alias("via")
    )
    held = direct.unionByName(via_group)
    none = users.join(held.select("user_name"), "user_name", "left_anti").select(
        "user_name",
        F.lit(None).cast("string").alias("privilege"),
        F.lit(None).cast("string").alias("object_type"),
        F.lit(None).cast("string").alias("object_name"),
        F.lit(None).cast("string").alias("via"),
    )
    return held.unionByName(none)


def users_without_access(
    grants: DataFrame, group_members: DataFrame, directory_users: DataFrame
) -> DataFrame:
    """Active users holding nothing, with the number of groups listing them."""
    ent = user_entitlements(grants, group_members, directory_users)
    holders = ent.where(F.col("privilege").isNotNull()).select("user_name")
    active = directory_users.where(F.col("active")).select("user_name")
    idle = active.join(holders, "user_name", "left_anti")
    groups = group_members.groupBy("user_name").agg(F.count_distinct("group_name").alias("groups"))
    return idle.join(groups, "user_name", "left").select(
        "user_name", F.coalesce("groups", F.lit(0)).cast("bigint").alias("groups")
    )


def redundant_grant_statements(grant_log: DataFrame) -> DataFrame:
    """Statements that changed nothing: re-grants and revokes of what was not held."""
    st = with_neighbour(_statements(grant_log), GRANT_KEY, "seq", ["action"], "previous")
    prev = F.col("prev_action")
    kind = (
        F.when((F.col("action") == "GRANT") & (prev == "GRANT"), "regrant")
        .when((F.col("action") == "REVOKE") & (prev.isNull() | (prev != "GRANT")), "noop_revoke")
    )
    return (
        st.select("seq", *GRANT_KEY, kind.alias("kind"))
        .where(F.col("kind").isNotNull())
    )


def unknown_principals(
    grant_log: DataFrame, grants: DataFrame, group_members: DataFrame, directory_users: DataFrame
) -> DataFrame:
    """Principals of the log that are neither a directory user nor a known group."""
    stmts = grant_log.groupBy("principal").agg(F.count(F.lit(1)).alias("statements"))
    users = directory_users.select(F.col("user_name").alias("principal"))
    groups = group_members.select(F.col("group_name").alias("principal")).distinct()
    unknown = stmts.join(users, "principal", "left_anti").join(groups, "principal", "left_anti")
    current = grants.groupBy("principal").agg(F.count(F.lit(1)).alias("current"))
    return unknown.join(current, "principal", "left").select(
        "principal",
        F.col("statements").cast("bigint"),
        F.coalesce("current", F.lit(0)).cast("bigint").alias("current"),
    )


def group_membership_report(group_members: DataFrame, directory_users: DataFrame) -> DataFrame:
    """Members per group, and how many are unknown to the directory or inactive."""
    members = group_members.select("group_name", "user_name").distinct()
    users = directory_users.select("user_name", "active")
    joined = members.join(users, "user_name", "left")
    return joined.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(F.col("active").isNull(), 1)).alias("unknown_members"),
        F.count(F.when(~F.col("active"), 1)).alias("inactive_members"),
    )


def _quoted(name: str) -> Column:
    return F.concat(F.lit("`"), F.replace(F.col(name), F.lit("`"), F.lit("``")), F.lit("`"))


def revoke_stale_access(grants: DataFrame, group_members: DataFrame, directory_users: DataFrame) -> DataFrame:
    """The statements that take all access from inactive users and unknown names.

    One row per privilege held and per group membership.  Names of groups are never stale.
    """
    members = group_members.select("group_name", F.col("user_name").alias("principal")).distinct()
    users = directory_users.select(F.col("user_name").alias("principal"), "active")
    reason = F.when(F.col("active").isNull(), "unknown").when(~F.col("active"), "inactive")
    stale = (
        grants.select("principal")
        .union(members.select("principal"))
        .distinct()
        .join(members.select(F.col("group_name").alias("principal")), "principal", "left_anti")
        .join(users, "principal", "left")
        .select("principal", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    target = F.when(F.col("object_type") == "EXTERNAL LOCATION", _quoted("object_name")).otherwise(F.col("object_name"))
    revoke = F.concat(
        F.lit("REVOKE "), "privilege", F.lit(" ON "), "object_type", F.lit(" "), target, F.lit(" FROM "), _quoted("principal")
    )
    leave = F.concat(F.lit("ALTER GROUP "), _quoted("group_name"), F.lit(" DROP USER "), _quoted("principal"))
    nothing = F.lit(None).cast("string")
    held = grants.select(*GRANT_KEY, nothing.alias("group_name"), revoke.alias("statement"))
    joined = members.select("principal", *[nothing.alias(c) for c in GRANT_KEY[1:]], "group_name", leave.alias("statement"))
    return held.union(joined).join(stale, "principal").select(*GRANT_KEY, "group_name", "reason", "statement")
