"""Raw alert records to canonical alerts, rejects and content keys.

Normalization is one narrow projection: each field takes its canonical column
when present, else its alias, else a default; numbers and the event time are
parsed from text. A record with a present but unparseable time, port or byte
count is not guessed at: it goes to the rejects table with the failing field,
so every input record lands in exactly one of the two outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertflow import rules, schemas
from alertflow.functions import parsing

# Numeric fields: canonical name -> Spark type.
_NUMERIC_FIELDS = {"source_port": "int", "destination_port": "int", "bytes_transferred": "bigint"}
# Order in which failing fields are reported.
REJECT_ORDER = ("timestamp", "source_port", "destination_port", "bytes_transferred")


def conform_raw(df: DataFrame) -> DataFrame:
    """Give a raw alert frame all 20 text fields; absent keys become null."""
    present = set(df.columns)
    cols = [
        (F.col(name).cast("string") if name in present else F.lit(None).cast("string")).alias(name)
        for name in schemas.RAW_ALERT_FIELDS
    ]
    extra = [F.col(c) for c in ("source_file", "received_at") if c in present]
    return df.select(*cols, *extra)


def chosen_field(name: str) -> Column:
    """The sent value of a field: canonical column if non-null, else its alias."""
    alias = schemas.ALERT_FIELD_ALIASES[name]
    if alias is None:
        return F.col(name)
    return F.coalesce(F.col(name), F.col(alias))


def as_timestamp(as_of) -> Column:
    """A run time given as text, datetime or Column, as a timestamp column."""
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    return F.lit(as_of).cast("timestamp")


def parse_records(records: DataFrame, as_of) -> DataFrame:
    """Parse raw records once; carries canonical columns plus reject fields.

    Output: the 13 canonical columns, raw_id, source_file, received_at,
    reject_reason and reject_value (both null for a clean record).
    """
    raw = conform_raw(records)
    if "source_file" not in raw.columns:
        raw = raw.withColumn("source_file", F.lit(None).cast("string"))
    if "received_at" not in raw.columns:
        raw = raw.withColumn("received_at", F.lit(None).cast("timestamp"))
    run_time = as_timestamp(as_of)

    # Three projections: chosen texts, parsed values, statuses.
    prefixes = {"timestamp": "_t"}
    texts = {"_t_text": chosen_field("timestamp")}
    for i, name in enumerate(_NUMERIC_FIELDS):
        prefixes[name] = f"_n{i}"
        texts[f"_n{i}_text"] = chosen_field(name)
    staged = raw.withColumns(texts)
    values = {"_t_value": parsing.parse_time_value(F.col("_t_text"))}
    for name, type_name in _NUMERIC_FIELDS.items():
        prefix = prefixes[name]
        values[f"{prefix}_value"] = parsing.integer_value(F.col(f"{prefix}_text"), type_name)
    staged = staged.withColumns(values)
    staged = staged.withColumns({
        f"{prefix}_status": parsing.parse_status(F.col(f"{prefix}_text"), F.col(f"{prefix}_value"))
        for prefix in prefixes.values()
    })

    reason = None
    value = None
    for name in REJECT_ORDER:
        prefix = prefixes[name]
        failing = F.col(f"{prefix}_status") == parsing.BAD
        text = F.col(f"{prefix}_text")
        reason = F.when(failing, F.lit(name)) if reason is None else reason.when(failing, F.lit(name))
        value = F.when(failing, text) if value is None else value.when(failing, text)

    def text_field(name: str) -> Column:
        return F.coalesce(chosen_field(name), F.lit(rules.ALERT_DEFAULTS[name])).alias(name)

    def number(name: str, type_name: str) -> Column:
        return F.coalesce(F.col(f"{prefixes[name]}_value"), F.lit(0)).cast(type_name).alias(name)

    return staged.select(
        text_field("id"),
        F.coalesce(F.col("_t_value"), run_time).alias("timestamp"),
        text_field("source_ip"),
        text_field("destination_ip"),
        text_field("event_type"),
        text_field("description"),
        text_field("severity"),
        text_field("user_agent"),
        number("source_port", "int"),
        number("destination_port", "int"),
        text_field("protocol"),
        number("bytes_transferred", "bigint"),
        text_field("status"),
        F.col("id").alias("raw_id"),
        F.col("source_file"),
        F.col("received_at"),
        reason.alias("reject_reason"),
        value.alias("reject_value"),
    )


def _rows_where(parsed: DataFrame, keep: Column, columns: list[Column]) -> DataFrame:
    """Rows of `parsed` where keep holds, as the given columns.

    Written as a conditional inline rather than a filter: a filter on the
    parse results would be pushed below the parsing projection and run every
    regular expression twice.
    """
    return parsed.select(F.inline(F.when(keep, F.array(F.struct(*columns)))))


def canonical_from_parsed(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _rows_where(parsed, F.col("reject_reason").isNull(), [F.col(c) for c in (*schemas.CANONICAL_COLUMNS, *keep)])


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    return _rows_where(
        parsed,
        F.col("reject_reason").isNotNull(),
        [
            F.col("raw_id").alias("id"),
            F.col("source_file"),
            F.col("received_at"),
            F.col("reject_reason").alias("reason"),
            F.col("reject_value").alias("raw_value"),
        ],
    )


def normalize_alerts(records: DataFrame, as_of) -> DataFrame:
    """The 13-column canonical alert for every record that parses."""
    return canonical_from_parsed(parse_records(records, as_of))


def reject_alerts(records: DataFrame, as_of) -> DataFrame:
    """Records holding a present but unparseable time, port or byte count."""
    return rejects_from_parsed(parse_records(records, as_of))


def event_time_texts(records: DataFrame, as_of) -> DataFrame:
    """Each distinct event-time text with its parse status and UTC value."""
    raw = conform_raw(records)
    texts = raw.select(F.col("timestamp").alias("raw_text")).distinct()
    parsed = parsing.with_event_time(texts, "raw_text", "_t")
    return parsed.select(
        "raw_text",
        F.col("_t_status").alias("status"),
        F.when(F.col("_t_status") == parsing.ABSENT, as_timestamp(as_of)).otherwise(F.col("_t_value")).alias("parsed"),
    )


def alert_key(df: DataFrame | None = None) -> Column:
    """Content key of a canonical alert: SHA-256 over all 13 normalized values.

    Equal alerts get equal keys on every run and partitioning; the values are
    serialized as a JSON array, so no two different alerts share the text
    that is hashed.
    """
    values = [
        F.unix_micros(F.col(c)).cast("string") if c == "timestamp" else F.col(c).cast("string")
        for c in schemas.CANONICAL_COLUMNS
    ]
    return F.sha2(F.to_json(F.array(*values)), 256)


def dedup_alerts(alerts: DataFrame) -> DataFrame:
    """One row per distinct canonical alert, with its key and copy count.

    Grouping on all 13 columns aggregates partially before the shuffle, so a
    burst of redeliveries collapses on the map side.
    """
    return (
        alerts.groupBy(*schemas.CANONICAL_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("alert_key", alert_key())
        .select(*schemas.CANONICAL_COLUMNS, "alert_key", "copies")
    )


def timeline(alerts: DataFrame) -> DataFrame:
    """Canonical alerts in event-time order with a stable position (seq).

    seq is 1 plus the number of rows strictly earlier by (timestamp, id); see
    ordering.rank_by for how the rank is computed without a global sort task.
    """
    from alertflow.operators.ordering import rank_by

    base = alerts.select("id", "timestamp", "source_ip", "event_type", "severity")
    return rank_by(base, [F.col("timestamp").asc(), F.col("id").asc()], "seq").select(
        "seq", "id", "timestamp", "source_ip", "event_type", "severity"
    )
