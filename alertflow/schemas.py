"""Declared schemas for every input and stage table."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Alert fields as senders write them: canonical name -> alias (or None).
ALERT_FIELD_ALIASES = {
    "id": None,
    "timestamp": None,
    "source_ip": "src_ip",
    "destination_ip": "dst_ip",
    "event_type": "type",
    "description": "desc",
    "severity": None,
    "user_agent": None,
    "source_port": "src_port",
    "destination_port": "dst_port",
    "protocol": None,
    "bytes_transferred": "bytes",
    "status": None,
}

# The 20 raw field names, in the order the exports list them.
RAW_ALERT_FIELDS = [
    "id", "timestamp", "source_ip", "src_ip", "destination_ip", "dst_ip", "event_type", "type",
    "description", "desc", "severity", "user_agent", "source_port", "src_port",
    "destination_port", "dst_port", "protocol", "bytes_transferred", "bytes", "status",
]

# One raw alert as exported: every field is nullable text.
RAW_ALERT_SCHEMA = StructType([StructField(name, StringType()) for name in RAW_ALERT_FIELDS])

# Raw alert records as the collector stores them.
ALERT_RECORD_SCHEMA = StructType(
    RAW_ALERT_SCHEMA.fields
    + [StructField("source_file", StringType()), StructField("received_at", TimestampType())]
)

CANONICAL_ALERT_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("source_ip", StringType()),
    StructField("destination_ip", StringType()),
    StructField("event_type", StringType()),
    StructField("description", StringType()),
    StructField("severity", StringType()),
    StructField("user_agent", StringType()),
    StructField("source_port", IntegerType()),
    StructField("destination_port", IntegerType()),
    StructField("protocol", StringType()),
    StructField("bytes_transferred", LongType()),
    StructField("status", StringType()),
])
CANONICAL_COLUMNS = [f.name for f in CANONICAL_ALERT_SCHEMA.fields]

REJECT_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("source_file", StringType()),
    StructField("received_at", TimestampType()),
    StructField("reason", StringType()),
    StructField("raw_value", StringType()),
])

ENRICHMENT_FIELDS = [
    StructField("source_whois_org", StringType()),
    StructField("source_whois_country", StringType()),
    StructField("source_whois_asn", StringType()),
    StructField("dest_whois_org", StringType()),
    StructField("dest_whois_country", StringType()),
    StructField("source_abuse_score", IntegerType()),
    StructField("dest_abuse_score", IntegerType()),
    StructField("mitre_tags", ArrayType(StringType())),
    StructField("risk_factors", ArrayType(StringType())),
    StructField("is_internal_traffic", BooleanType()),
    StructField("external_source", BooleanType()),
    StructField("external_dest", BooleanType()),
    StructField("threat_score", IntegerType()),
    StructField("geo_country", StringType()),
]
ENRICHED_ALERT_SCHEMA = StructType(CANONICAL_ALERT_SCHEMA.fields + ENRICHMENT_FIELDS)
ENRICHED_COLUMNS = [f.name for f in ENRICHED_ALERT_SCHEMA.fields]

TRIAGE_FIELDS = [
    StructField("risk_level", StringType()),
    StructField("risk_score", DoubleType()),
    StructField("triage_timestamp", TimestampType()),
    StructField("confidence", DoubleType()),
    StructField("priority", IntegerType()),
]

# Network ownership and reputation feed.
NET_INTEL_SCHEMA = StructType([
    StructField("cidr", StringType()),
    StructField("org", StringType()),
    StructField("asn", StringType()),
    StructField("country", StringType()),
    StructField("abuse_score", IntegerType()),
    StructField("category", StringType()),
    StructField("updated_at", TimestampType()),
])

PRIOR_BLOCKS_SCHEMA = StructType([
    StructField("ip", StringType()),
    StructField("alert_id", StringType()),
    StructField("blocked_timestamp", StringType()),
    StructField("rule", StringType()),
    StructField("reason", StringType()),
])

SIEM_PAGE_SCHEMA = StructType([
    StructField("page_id", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("manager", StringType()),
    StructField("page_offset", IntegerType()),
    StructField("body", StringType()),
])

# One SIEM API page body. Items and their blocks are read as raw JSON text and
# parsed one by one, so a block of another type leaves the rest readable.
SIEM_BODY_SCHEMA = StructType([
    StructField("data", StructType([
        StructField("affected_items", ArrayType(StringType())),
    ])),
])
SIEM_ITEM_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("timestamp", StringType()),
    StructField("rule", StringType()),
    StructField("agent", StringType()),
    StructField("data", StringType()),
    StructField("full_log", StringType()),
])
# The level and the ATT&CK block stay text because senders write levels as
# numbers or quoted strings and the ATT&CK block as an object or an array.
SIEM_RULE_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("description", StringType()),
    StructField("level", StringType()),
    StructField("mitre", StringType()),
])
SIEM_AGENT_SCHEMA = StructType([
    StructField("name", StringType()),
])
SIEM_DATA_SCHEMA = StructType([
    StructField("srcip", StringType()),
    StructField("dstip", StringType()),
])

ENDPOINT_LINE_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("collector", StringType()),
    StructField("received_at", TimestampType()),
    StructField("line", StringType()),
])

# One forwarded endpoint event. EventID is read as text and validated so a
# wrongly typed id does not null the whole record; so is EventData, whose
# fields are parsed by themselves.
ENDPOINT_EVENT_SCHEMA = StructType([
    StructField("EventID", StringType()),
    StructField("RecordID", StringType()),
    StructField("TimeCreated", StringType()),
    StructField("Computer", StringType()),
    StructField("EventData", StringType()),
])
ENDPOINT_DATA_SCHEMA = StructType([
    StructField("Image", StringType()),
    StructField("CommandLine", StringType()),
    StructField("User", StringType()),
    StructField("SourceIp", StringType()),
    StructField("DestinationIp", StringType()),
])
