"""Reconstruct key-value state (plain values, records and TTLs) for all keys from a command log.

A log has the columns seq, issued_at, entry_key, op, field_name, payload and ttl_seconds. Commands are
ordered by `seq` alone, and rows with the same `seq` are duplicates of one command.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import holds, all_not_null
from tillworks.functions.times import add_seconds, seconds_between
from tillworks.operators.joins import lookup_join
from tillworks.operators.ordered import OrderedGroups, running_max
from tillworks.operators.ranking import last_per_key


def op_is(*ops: str) -> Column:
    """Return a condition matching commands whose `op` is one of `ops`."""
    return F.col("op").isin(*ops)


def expiry_time() -> Column:
    """Return the expiry time of a SET, or null for other commands and for a SET without a TTL."""
    return F.when(op_is("SET"), add_seconds("issued_at", "ttl_seconds"))


def log_end_time(log_df: DataFrame) -> Column:
    """Return the log's latest `issued_at` as a scalar subquery."""
    return log_df.agg(F.max("issued_at")).scalar()


def plain_writes(log_df: DataFrame) -> DataFrame:
    """Return the SET and DEL commands: entry_key, seq, op, issued_at, payload and `expires_at`."""
    columns = [
        "entry_key",
        "seq",
        "op",
        "issued_at",
        "payload",
        expiry_time().alias("expires_at"),
    ]
    return log_df.where(op_is("SET", "DEL")).select(*columns)


def latest_field_writes(log_df: DataFrame) -> DataFrame:
    """Return the payload and seq of each key's latest HSET per field and latest DEL (null `field_name`)."""
    field_name = F.when(op_is("HSET"), F.col("field_name")).alias("field_name")
    writes_df = log_df.where(
        op_is("DEL") | (op_is("HSET") & all_not_null("field_name"))
    )
    writes_df = writes_df.select("entry_key", field_name, "payload", "seq")
    return last_per_key(writes_df, ["entry_key", "field_name"], "seq")


def latest_values(log_df: DataFrame) -> DataFrame:
    """Return the keys whose latest write is a SET, even if expired: entry_key, payload, last_seq, expires_at."""
    latest_df = last_per_key(
        plain_writes(log_df).drop("issued_at"), ["entry_key"], "seq"
    )
    return latest_df.where(op_is("SET")).selectExpr(
        "entry_key", "payload", "seq AS last_seq", "expires_at"
    )


def drop_deleted_fields(latest_writes_df: DataFrame) -> DataFrame:
    """Filter the output of `latest_field_writes` to fields with no later DEL of their key."""
    deletes_df = latest_writes_df.where("field_name IS NULL").selectExpr(
        "entry_key", "seq AS deleted_at"
    )
    return (
        lookup_join(
            latest_writes_df.where(all_not_null("field_name")),
            deletes_df,
            ["entry_key"],
        )
        .where("deleted_at IS NULL OR seq > deleted_at")
        .selectExpr("entry_key", "field_name", "payload", "seq AS last_seq")
    )


def current_fields(log_df: DataFrame) -> DataFrame:
    """Return one row per field of each current record: entry_key, field_name, payload, last_seq."""
    return drop_deleted_fields(latest_field_writes(log_df))


def records(fields_df: DataFrame) -> DataFrame:
    """Aggregate `current_fields` into one row per key, with `record_fields` sorted by name and last_seq."""
    return fields_df.groupBy("entry_key").agg(
        F.sort_array(F.collect_list(F.struct("field_name", "payload"))).alias(
            "record_fields"
        ),
        F.max("last_seq").alias("last_seq"),
    )


def answer_record_reads(requests_df: DataFrame, fields_df: DataFrame) -> DataFrame:
    """Resolve reads against `current_fields`, returning `reply` for HGET and `record_fields` for HGETALL."""
    reads_df = (
        requests_df.where(op_is("HGET", "HGETALL"))
        .select("seq", "entry_key", "op", "field_name")
        .distinct()
    )
    replies_df = fields_df.selectExpr("entry_key", "field_name", "payload AS reply")
    hget_df = lookup_join(
        reads_df.where(op_is("HGET")), replies_df, ["entry_key", "field_name"]
    )

    hgetall_reads_df = reads_df.where(op_is("HGETALL"))
    requested_keys_df = (
        requests_df.where(op_is("HGETALL")).select("entry_key").distinct()
    )
    records_df = records(
        lookup_join(fields_df, requested_keys_df, ["entry_key"], "semi")
    ).drop("last_seq")
    hgetall_df = lookup_join(hgetall_reads_df, records_df, ["entry_key"])
    hgetall_df = hgetall_df.withColumn(
        "record_fields", F.coalesce("record_fields", F.array())
    )
    return hget_df.unionByName(hgetall_df, allowMissingColumns=True).drop("field_name")


def key_states_at(log_df: DataFrame, as_of: Column) -> DataFrame:
    """Return the `key_state`, `seconds_left` and readable payload at `as_of` for each key set by then.

    `seconds_left` is -1 for a value without a TTL and -2 for an expired or deleted one.
    """
    latest_df = (
        plain_writes(log_df.where(F.col("issued_at") <= as_of))
        .groupBy("entry_key")
        .agg(
            F.max_by(F.struct("op", "payload", "expires_at"), "seq").alias("last"),
            F.bool_or(op_is("SET")).alias("ever_set"),
        )
        .where("ever_set")
        .select("entry_key", "last.*")
    )
    is_permanent = op_is("SET") & ~all_not_null("expires_at")
    is_live = F.col("expires_at") > as_of
    state = (
        F.when(op_is("DEL"), "deleted")
        .when(is_permanent, "permanent")
        .when(is_live, "live")
    )
    seconds_left = F.when(is_permanent, -1).when(
        is_live, F.floor(seconds_between(as_of, "expires_at"))
    )
    return latest_df.select(
        "entry_key",
        state.otherwise("expired").alias("key_state"),
        seconds_left.otherwise(-2).cast("bigint").alias("seconds_left"),
        F.when(is_permanent | is_live, F.col("payload")).alias("payload"),
    )


def replay_reads(log_df: DataFrame) -> DataFrame:
    """Return the point-in-time result of each GET: seq, entry_key, `outcome`, `reply` and `source_seq`."""
    commands_df = log_df.where(op_is("GET", "SET", "DEL")).select(
        "entry_key", "seq", "op", "issued_at", expiry_time().alias("expires_at")
    )
    write = F.when(
        ~op_is("GET"), F.struct("seq", op_is("SET").alias("is_set"), "expires_at")
    )
    by_key = OrderedGroups.of(commands_df, ["entry_key"], ["seq"]).distinct()
    reads_df = by_key.running(source=running_max(write)).rows().where(op_is("GET"))

    outcome = (
        F.when(~holds(F.col("source.is_set")), "absent")
        .when(F.col("issued_at") >= F.col("source.expires_at"), "expired")
        .otherwise("hit")
    )
    outcomes_df = reads_df.withColumns(
        {"outcome": outcome, "source_seq": F.col("source.seq")}
    )
    # Payloads can be large, so exclude them from the sort and join them back afterwards.
    payloads_df = log_df.where(op_is("SET")).select("seq", "payload").distinct()
    reply = F.when(F.col("outcome") == "hit", F.col("payload"))
    joined_df = lookup_join(outcomes_df, payloads_df, {"source_seq": "seq"})
    return joined_df.select(
        "seq", "entry_key", "outcome", reply.alias("reply"), "source_seq"
    )


def with_end_states(writes_df: DataFrame, as_of: Column) -> DataFrame:
    """Deduplicate `plain_writes` and add `ending`, the end state of each SET at `as_of` (null for a DEL).

    `ending` is 'deleted' or 'replaced' if the key's next write was issued strictly before the
    expiry time. Otherwise it is 'lapsed' if the value has expired, and 'open' if it has not.
    """
    by_key = OrderedGroups.of(writes_df, ["entry_key"], ["seq"]).distinct()
    with_next_df = by_key.with_next("next", ["op", "issued_at"]).rows()
    is_superseded = all_not_null("next") & ~holds(
        F.col("next.issued_at") >= F.col("expires_at")
    )
    end_state = (
        F.when(is_superseded & (F.col("next.op") == "DEL"), "deleted")
        .when(is_superseded, "replaced")
        .when(F.col("expires_at") <= as_of, "lapsed")
        .otherwise("open")
    )
    return with_next_df.withColumn("ending", F.when(op_is("SET"), end_state)).drop(
        "next"
    )
