"""SIEM API pages and endpoint event lines: unwrap, flatten, score, conform.

Both feeds arrive as JSON text inside table rows. They are parsed with declared
schemas, the outer object first. Text that is not one whole JSON value is
counted or set apart instead of failing the job. Items and their blocks are then parsed by themselves: a
block of another type has null fields and takes nothing else with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from alertflow import rules, schemas
from alertflow.functions import parsing
from alertflow.operators.normalize import as_timestamp

_CORRUPT = "_corrupt_record"


def _with_corrupt(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(_CORRUPT, StringType())])


# ---------------------------------------------------------------- SIEM pages


def scan_siem_pages(pages: DataFrame) -> DataFrame:
    """One row per affected item of every page whose body is valid JSON.

    Columns: page_id, item_pos (0-based), item_id, ts_text, rule_id,
    rule_description, rule_level, mitre (compact JSON text), agent_name,
    srcip, dstip, full_log. A level given as digits (number or quoted) is that
    number; anything else is null. An item that is no object has null fields.
    """
    # A conditional explode rather than a filter: a filter on the parsed
    # column would be pushed below the projection and parse every body twice.
    envelope = F.from_json("body", schemas.SIEM_BODY_SCHEMA)
    items = pages.select(
        "page_id",
        F.posexplode(F.when(parsing.is_json(F.col("body")), envelope["data"]["affected_items"])).alias("item_pos", "item"),
    ).withColumn("item", F.from_json("item", schemas.SIEM_ITEM_SCHEMA)).select(
        "page_id", "item_pos", "item",
        F.from_json("item.rule", schemas.SIEM_RULE_SCHEMA).alias("rule"),
        F.from_json("item.agent", schemas.SIEM_AGENT_SCHEMA).alias("agent"),
        F.from_json("item.data", schemas.SIEM_DATA_SCHEMA).alias("data"),
    )
    level_text = F.col("rule.level")
    return items.select(
        "page_id",
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item.id").alias("item_id"),
        F.col("item.timestamp").alias("ts_text"),
        F.col("rule.id").alias("rule_id"),
        F.col("rule.description").alias("rule_description"),
        F.when(level_text.rlike(r"^[0-9]+\z"), level_text.try_cast("int")).alias("rule_level"),
        F.col("rule.mitre").alias("mitre"),
        F.col("agent.name").alias("agent_name"),
        F.col("data.srcip").alias("srcip"),
        F.col("data.dstip").alias("dstip"),
        F.col("item.full_log").alias("full_log"),
    )


def siem_page_failures(pages: DataFrame) -> DataFrame:
    """Pages whose body is not valid JSON (page_id, fetched_at, reason). Valid JSON without items is no failure."""
    valid = F.coalesce(parsing.is_json(F.col("body")), F.lit(False))
    return pages.filter(~valid).select("page_id", "fetched_at", F.lit("body is not valid JSON").alias("reason"))


SIEM_RAW_FIELDS = [
    "item_id", "ts_text", "rule_id", "rule_description", "rule_level", "mitre", "agent_name", "srcip",
    "dstip", "full_log",
]


def siem_severity(level: Column) -> Column:
    """Feed severity from a rule level (absent counts as 0)."""
    lvl = F.coalesce(level, F.lit(0))
    return (
        F.when(lvl >= 12, F.lit("critical"))
        .when(lvl >= 7, F.lit("high"))
        .when(lvl >= 4, F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def flatten_siem(items: DataFrame, as_of, keep: list[str] | None = None) -> DataFrame:
    """Scanned SIEM items to the feed's 10-column alert shape (plus keys and
    any `keep` columns of the items)."""
    run_time = as_timestamp(as_of)
    unknown = F.lit("unknown")
    return items.select(
        "page_id",
        "item_pos",
        F.coalesce(F.col("item_id"), F.concat(F.lit(rules.SIEM_ID_PREFIX), F.date_format(run_time, "yyyyMMddHHmmss"))).alias("id"),
        F.coalesce(parsing.parse_time_value(F.col("ts_text")), run_time).alias("timestamp"),
        F.coalesce(F.col("srcip"), unknown).alias("source_ip"),
        F.coalesce(F.col("dstip"), unknown).alias("destination_ip"),
        F.coalesce(F.col("rule_description"), unknown).alias("event_type"),
        siem_severity(F.col("rule_level")).alias("severity"),
        F.coalesce(F.col("full_log"), F.lit("")).alias("raw_log"),
        F.coalesce(F.col("agent_name"), unknown).alias("agent_name"),
        F.coalesce(F.col("rule_id"), unknown).alias("rule_id"),
        F.coalesce(F.col("mitre"), F.lit("[]")).alias("mitre_attack"),
        *(keep or []),
    )


def high_level_items(items: DataFrame, min_level: int = 7) -> DataFrame:
    """Scanned items with a known rule level of at least min_level."""
    return items.filter(F.col("rule_level") >= min_level).select(
        "page_id", "item_pos", "item_id", "rule_id", "rule_level", siem_severity(F.col("rule_level")).alias("severity")
    )


def siem_item_key() -> Column:
    """Content key of a raw SIEM item: re-fetched copies share it."""
    return F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in SIEM_RAW_FIELDS])), 256)


# ---------------------------------------------------------------- endpoint lines

UNREADABLE_BLANK = "blank line"
UNREADABLE_NOT_JSON = "not a JSON object"
UNREADABLE_NO_EVENT_ID = "no EventID"


def _parsed_lines(lines: DataFrame) -> DataFrame:
    parsed = lines.withColumn("_ev", F.from_json(F.col("line"), _with_corrupt(schemas.ENDPOINT_EVENT_SCHEMA)))
    event_id = F.col("_ev.EventID")
    reason = (
        F.when(parsing.is_blank(F.col("line")), F.lit(UNREADABLE_BLANK))
        .when(F.col("_ev").isNull() | F.col(f"_ev.{_CORRUPT}").isNotNull() | ~parsing.is_json(F.col("line")), F.lit(UNREADABLE_NOT_JSON))
        .when(~F.coalesce(event_id.rlike(r"^-?[0-9]+\z"), F.lit(False)), F.lit(UNREADABLE_NO_EVENT_ID))
    )
    return parsed.withColumn("_reason", reason)


def event_name(event_id: Column) -> Column:
    """Name of an event id, given as digits of any length."""
    names = F.create_map(*[item for k, v in rules.ENDPOINT_EVENT_NAMES.items() for item in (F.lit(k), F.lit(v))])
    return F.coalesce(
        F.try_element_at(names, event_id.try_cast("int")),
        F.concat(F.lit(rules.ENDPOINT_OTHER_EVENT_PREFIX), F.coalesce(event_id.try_cast("decimal(38,0)").cast("string"), event_id)),
    )


def flatten_endpoint(lines: DataFrame, as_of) -> DataFrame:
    """Endpoint lines that parse as a JSON object with an EventID, in the
    11-column endpoint alert shape (plus line_id)."""
    run_time = as_timestamp(as_of)
    unknown = F.lit("unknown")
    events = _parsed_lines(lines).select(
        "line_id", "line", F.explode(F.when(F.col("_reason").isNull(), F.array(F.col("_ev")))).alias("_ev")
    ).withColumn("_data", F.from_json("_ev.EventData", schemas.ENDPOINT_DATA_SCHEMA))
    data = F.col("_data")
    return events.select(
        "line_id",
        F.concat(F.lit(rules.ENDPOINT_ID_PREFIX), F.coalesce(F.col("_ev.RecordID"), unknown)).alias("id"),
        F.coalesce(parsing.parse_time_value(F.col("_ev.TimeCreated")), run_time).alias("timestamp"),
        F.coalesce(data["SourceIp"], unknown).alias("source_ip"),
        F.coalesce(data["DestinationIp"], unknown).alias("destination_ip"),
        event_name(F.col("_ev.EventID")).alias("event_type"),
        F.coalesce(data["Image"], unknown).alias("process_name"),
        F.coalesce(data["CommandLine"], F.lit("")).alias("command_line"),
        F.coalesce(data["User"], unknown).alias("user"),
        F.coalesce(F.col("_ev.Computer"), unknown).alias("computer_name"),
        F.col("line").alias("raw_log"),
    )


def unreadable_endpoint_lines(lines: DataFrame) -> DataFrame:
    """Lines set apart from endpoint alerts, with the reason."""
    return _parsed_lines(lines).select(
        "line_id", "collector", "received_at",
        F.explode(F.when(F.col("_reason").isNotNull(), F.array(F.col("_reason")))).alias("reason"),
    )


def endpoint_risk_score(process_name: Column, command_line: Column, destination_ip: Column,
                        event_type: Column) -> Column:
    """0-100 endpoint score from process, command line, destination and registry rules."""
    image = F.lower(F.coalesce(process_name, F.lit("")))
    command = F.lower(F.coalesce(command_line, F.lit("")))
    process_hit = F.lit(False)
    for fragment in rules.SUSPICIOUS_PROCESSES:
        process_hit = process_hit | image.contains(fragment)
    command_hit = F.lit(False)
    for fragment in rules.SUSPICIOUS_COMMAND_FRAGMENTS:
        command_hit = command_hit | command.contains(fragment)
    internal = F.lit(False)
    for prefix in rules.ENDPOINT_INTERNAL_PREFIXES:
        internal = internal | destination_ip.startswith(prefix)
    external = F.coalesce((destination_ip != "") & ~internal, F.lit(False))
    total = (
        F.when(process_hit, 30).otherwise(0)
        + F.when(command_hit, 40).otherwise(0)
        + F.when(external, 20).otherwise(0)
        + F.when(F.coalesce(event_type.contains("Registry"), F.lit(False)), 15).otherwise(0)
    )
    return F.least(total, F.lit(100)).cast("int")


def score_endpoint(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "endpoint_risk_score",
        endpoint_risk_score(F.col("process_name"), F.col("command_line"), F.col("destination_ip"), F.col("event_type")),
    )


# ---------------------------------------------------------------- conform


def _title_case(text: Column) -> Column:
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, 2, 1 << 30)))


def _raw_description(raw_log: Column) -> Column:
    return F.when(F.coalesce(raw_log, F.lit("")) == "", F.lit(rules.ALERT_DEFAULTS["description"])).otherwise(raw_log)


def conform_siem(flat: DataFrame) -> DataFrame:
    """SIEM alerts as canonical alerts (feed text kept, defaults filled)."""
    return flat.select(
        "id", "timestamp", "source_ip", "destination_ip", "event_type",
        _raw_description(F.col("raw_log")).alias("description"),
        _title_case(F.col("severity")).alias("severity"),
        *_feed_defaults(),
    ).select(*schemas.CANONICAL_COLUMNS)


def conform_endpoint(flat: DataFrame) -> DataFrame:
    """Endpoint alerts as canonical alerts; severity takes the default."""
    return flat.select(
        "id", "timestamp", "source_ip", "destination_ip", "event_type",
        _raw_description(F.col("raw_log")).alias("description"),
        F.lit(rules.ALERT_DEFAULTS["severity"]).alias("severity"),
        *_feed_defaults(),
    ).select(*schemas.CANONICAL_COLUMNS)


def _feed_defaults() -> list[Column]:
    return [
        F.lit(rules.ALERT_DEFAULTS["user_agent"]).alias("user_agent"),
        F.lit(0).cast("int").alias("source_port"),
        F.lit(0).cast("int").alias("destination_port"),
        F.lit(rules.ALERT_DEFAULTS["protocol"]).alias("protocol"),
        F.lit(0).cast("bigint").alias("bytes_transferred"),
        F.lit(rules.ALERT_DEFAULTS["status"]).alias("status"),
    ]
