"""Jobs over user accounts: likely break-ins, people with many accounts, and erasure of users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.functions.lines import decode_utf8
from clickrank.functions.windows import floor_div
from clickrank.operators.components import components
from clickrank.sources.tables import BEHAVIOR_LINES, BEHAVIOR_LOG, TOPIC_RECORDS, new_run_dir, read_table, table_path, write_and_read

FAILURES, WITHIN_S = 5, 600

ACCOUNT_TAKEOVERS_SQL = """
WITH fails AS (SELECT user_id, ts_s, ip FROM login_attempts WHERE event_type = 'fail'),
successes AS (SELECT DISTINCT user_id, ts_s, ip FROM login_attempts WHERE event_type = 'success'),
firsts AS (SELECT user_id, ip, min(ts_s) AS first_s FROM successes GROUP BY ALL)
SELECT s.user_id, s.ts_s, s.ip, count(*) AS fail_count, count(DISTINCT nullif(f.ip, '')) AS address_count,
       CASE WHEN s.ip <> '' THEN any_value(k.first_s) < s.ts_s - 600 END AS is_known_address
FROM successes s JOIN fails f ON s.user_id = f.user_id AND f.ts_s BETWEEN s.ts_s - 600 AND s.ts_s
LEFT JOIN firsts k ON k.user_id = s.user_id AND k.ip = s.ip
GROUP BY s.user_id, s.ts_s, s.ip HAVING count(*) >= 5
"""


def account_takeovers(attempts: DataFrame, min_fails: int = FAILURES, within_s: int = WITHIN_S) -> DataFrame:
    """Logins that followed at least ``min_fails`` failures on the same account within ``within_s`` seconds.

    Failures in the login's own second count.  ``address_count`` is the number
    of addresses they came from; ``is_known_address`` tells whether the user
    had logged in from the login's address before that time.  Event types are
    compared exactly.  Time is cut into stretches of ``within_s``, so that an
    account tried all week is split over many tasks.
    """
    known = attempts.where(F.col("event_type").isin("fail", "success") & F.col("user_id").isNotNull() & F.col("ts_s").isNotNull())
    fail = F.col("event_type") == "fail"
    seconds = known.groupBy("user_id", "ts_s").agg(F.count_if(fail).alias("n"), F.bool_or(~fail).alias("success"))
    placed = seconds.withColumn("own", floor_div(F.col("ts_s"), within_s)).withColumn("stretch", F.explode(F.array("own", F.col("own") + 1)))
    recent = Window.partitionBy("user_id", "stretch").orderBy("ts_s").rangeBetween(-within_s, 0)
    suspect = (
        placed.withColumn("fail_count", F.sum("n").over(recent))
        .where((F.col("stretch") == F.col("own")) & F.col("success") & (F.col("fail_count") >= min_fails))
        .select("user_id", "ts_s", "own", "fail_count")
    )
    # An address failed in time if its last failure of the stretch before, or its first one of this stretch, did.
    spans = known.where(fail & (F.col("ip") != "")).groupBy("user_id", floor_div(F.col("ts_s"), within_s).alias("stretch"), "ip").agg(
        F.min("ts_s").alias("first_s"), F.max("ts_s").alias("last_s")
    )
    near = suspect.withColumn("stretch", F.explode(F.array(F.col("own") - 1, "own"))).join(spans, ["user_id", "stretch"])
    addresses = (
        near.where((F.col("last_s") >= F.col("ts_s") - within_s) & (F.col("first_s") <= F.col("ts_s")))
        .groupBy("user_id", "ts_s").agg(F.count_distinct("ip").alias("address_count"))
    )
    successes = known.where(~fail).select("user_id", "ts_s", "ip").distinct()
    firsts = successes.where("ip != ''").groupBy("user_id", "ip").agg(F.min("ts_s").alias("first_s"))
    return (
        successes.join(suspect.drop("own"), ["user_id", "ts_s"])
        .join(addresses, ["user_id", "ts_s"], "left")
        .join(firsts, ["user_id", "ip"], "left")
        .select(
            "user_id", "ts_s", "ip", "fail_count", F.coalesce("address_count", F.lit(0)).alias("address_count"),
            (F.col("first_s") < F.col("ts_s") - within_s).alias("is_known_address"),
        )
    )


def run_account_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_takeovers(read_table(spark, data_dir, "login_attempts"))


def linked_accounts(uses: DataFrame) -> DataFrame:
    """Group the users of ``uses`` (``user_id``, ``ip``) who share an address, directly or through others.

    Addresses are compared without regard to the case of a to z; null, empty
    and ``-`` are none.  Returns every user with ``group_id``, the smallest
    user of the group, and the group's numbers of users and addresses.
    """
    address = F.translate("ip", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    uses = uses.where("user_id is not null").select("user_id", F.when(~F.col("ip").isin("", "-"), address).alias("address")).distinct()
    uses = write_and_read(uses, new_run_dir(uses.sparkSession, "address-uses"))
    owners = uses.where("address is not null").groupBy("address").agg(F.min("user_id").alias("owner"))
    found = components(uses.join(owners, "address").select("user_id", "owner"))
    found = write_and_read(found, new_run_dir(uses.sparkSession, "account-groups")).withColumnRenamed("component", "group_id")

    def grouped(rows: DataFrame, user: str) -> DataFrame:
        return rows.join(found, F.col(user) == F.col("node"), "left").withColumn("group_id", F.coalesce("group_id", user)).drop("node")

    users = grouped(uses.select("user_id").distinct(), "user_id")
    sizes = users.groupBy("group_id").agg(F.count(F.lit(1)).alias("user_count"))
    addresses = grouped(owners, "owner").groupBy("group_id").agg(F.count(F.lit(1)).alias("address_count"))
    return users.join(sizes, "group_id").join(addresses, "group_id", "left").select(
        "user_id", "group_id", "user_count", F.coalesce("address_count", F.lit(0)).alias("address_count")
    )


def run_linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts by the addresses of their successful logins and of their requests."""
    logins = read_table(spark, data_dir, "login_attempts").where("event_type = 'success'")
    return linked_accounts(logins.select("user_id", "ip").unionByName(read_table(spark, data_dir, "access_log").select("user_id", "ip")))


def line_owner(line: Column) -> Column:
    """The user of a log line, malformed or not: its first run of digits, unless a separator stands before it."""
    return F.regexp_extract(line, r"^[^0-9,;]*([0-9]+)", 1).try_cast("long")


def _owners(table: str) -> list[Column]:
    """The users that a row of a stored table belongs to; null is nobody."""
    if table == BEHAVIOR_LINES:
        return [line_owner(F.col("value"))]
    if table == TOPIC_RECORDS:
        return [line_owner(decode_utf8(F.col(c))) for c in ("value", "key")]
    return [F.col("user_id")]


def without_users(rows: DataFrame, owners: list[Column], users: DataFrame) -> DataFrame:
    """The rows that belong to none of ``users``, a table of one column; all columns stay as they are."""
    gone = users.toDF("_gone")
    for owner in owners:
        rows = rows.withColumn("_owner", owner).join(gone, F.col("_owner") == F.col("_gone"), "left_anti").drop("_owner")
    return rows


def erase_users(spark: SparkSession, data_dir: str, users: DataFrame, out_dir: str) -> DataFrame:
    """Write each stored table without the rows of ``users`` to ``out_dir`` and count what went and what stayed.

    The stored tables are left as they are.  Fails if a new table still holds
    a row of an erased user.
    """
    users = write_and_read(users.toDF("user_id").where("user_id is not null").distinct(), new_run_dir(spark, "erased-users"))
    counts = []
    for table in (BEHAVIOR_LOG, BEHAVIOR_LINES, TOPIC_RECORDS, "login_attempts", "marketing_events", "access_log"):
        rows = read_table(spark, data_dir, table)
        kept = write_and_read(without_users(rows, _owners(table), users), table_path(out_dir, table))
        n_kept = kept.count()
        for owner in _owners(table):
            if not kept.select(owner.alias("owner")).join(users, F.col("owner") == F.col("user_id"), "left_semi").isEmpty():
                raise RuntimeError(f"{table} still holds rows of erased users")
        counts.append((table, rows.count() - n_kept, n_kept))
    return spark.createDataFrame(counts, "table_name string, erased_count long, kept_count long")


def run_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the users who removed the app."""
    gone = read_table(spark, data_dir, "marketing_events").where("behavior = 'uninstall'").select("user_id")
    return erase_users(spark, data_dir, gone, new_run_dir(spark, "without-erased-users"))
