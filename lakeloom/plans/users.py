"""User payloads: nested JSON responses flattened to one row per user; records a
not-null target would reject are set apart, the rest appended to the users table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.columns import flatten
from lakeloom.operators.quality import violations
from lakeloom.schemas import schema
from lakeloom.sinks.tables import write_jdbc

PAYLOAD_SCHEMA = schema(
    "results array<struct<name: struct<first: string, last: string>, location: struct<country: string>, "
    "login: struct<username: string, password: string>, email: string>>"
)
USER_FIELDS = {
    "firstname": "results[0].name.first",
    "lastname": "results[0].name.last",
    "country": "results[0].location.country",
    "username": "results[0].login.username",
    "password": "results[0].login.password",
    "email": "results[0].email",
}


def parse_users(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """The first user of each JSON payload text, flattened to six columns."""
    parsed = bodies.select(F.from_json(F.col(body_col), PAYLOAD_SCHEMA).alias("p")).select("p.*")
    return flatten(parsed, USER_FIELDS)


def split_valid(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rejected rows have a null in a required column."""
    bad = violations(users, not_null=list(USER_FIELDS))
    return users.where(~bad), users.where(bad)


def load_users(
    users: DataFrame,
    root: str,
    jdbc_url: str | None = None,
    jdbc_properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Quarantine rejected rows; append accepted rows to the relational users table
    (or, without a URL, to the lake's users table). Returns the accepted rows."""
    accepted, rejected = split_valid(users)
    rejected.write.mode("append").parquet(f"{root}/rejected_users")
    if jdbc_url:
        write_jdbc(accepted, jdbc_url, "users", mode="append", properties=jdbc_properties)
    else:
        accepted.write.mode("append").parquet(f"{root}/users")
    return accepted
