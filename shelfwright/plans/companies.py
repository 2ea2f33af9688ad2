"""Companies of the catalogue with stable ids, and the games they made or published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.integrity import KeyViolationError, foreign_key_violations, primary_key_violations
from shelfwright.session import materialize

ROLES = ["developer", "publisher"]


def company_name(studio: Column) -> Column:
    """A scrubbed studio name in lower case with single spaces; NULL when nothing is left."""
    name = F.trim(F.regexp_replace(F.lower(studio), r"[ \t\n\x{0B}\f\r]+", " "))
    return F.when(name != "", name)


def company_roles(clean: DataFrame) -> DataFrame:
    """One row per catalogue row and role that names a company.

    The id is a hash of the name, so it never depends on other rows or loads.
    """
    named = clean.select("doc_id", "game_id", *[company_name(F.col(role)).alias(role) for role in ROLES])
    roles = named.unpivot(["doc_id", "game_id"], ROLES, "role", "company").filter("company IS NOT NULL")
    return roles.select("doc_id", "role", "game_id", F.sha2("company", 256).alias("company_id"), "company")


def publish_companies(clean: DataFrame, store, load_id: str) -> DataFrame:
    """Write ``companies``, then ``company_roles``, to ``store`` and return the roles.

    Both keys are checked first, and nothing is written if one is violated. Publishing
    the same ``load_id`` again replaces its rows.
    """
    roles = materialize(company_roles(clean))
    companies = roles.select("company_id", "company").distinct()
    links = roles.withColumn("link", F.concat_ws(" ", "doc_id", "role"))
    checks = [
        primary_key_violations(companies, "company_id", "companies"),
        primary_key_violations(links, "link", "company_roles"),
        foreign_key_violations(roles, companies, "company_id", "company_roles"),
    ]
    for found in checks:
        sample = found.limit(5).collect()
        if sample:
            raise KeyViolationError(f"company keys violated, nothing written: {[r.asDict() for r in sample]}")
    store.append("companies", companies, load_id)
    store.append("company_roles", roles, load_id)
    return roles


# Equivalent DuckDB SQL over the clean catalogue built from the game_docs view.
def _roles_sql() -> str:
    from shelfwright.plans.catalog import ASSIGN_GAME_IDS_SQL, HARDWARE_SIZES_SQL, SCRUB_TEXT_SQL

    return f"""
WITH named AS (
  SELECT i.doc_id, r.role, i.game_id, trim(regexp_replace(lower(
    CASE r.role WHEN 'developer' THEN s.developer ELSE s.publisher END), '[ \\t\\n\\v\\f\\r]+', ' ', 'g')) AS company
  FROM ({ASSIGN_GAME_IDS_SQL}) i JOIN ({SCRUB_TEXT_SQL}) s USING (doc_id) JOIN ({HARDWARE_SIZES_SQL}) h USING (doc_id),
    (VALUES ('developer'), ('publisher')) r(role)
  WHERE h.in_bounds)
SELECT doc_id, role, game_id, sha256(company) AS company_id, company FROM named WHERE company <> ''
"""


COMPANY_ROLES_SQL = _roles_sql()
