"""Alert enrichment: ownership, reputation, techniques, factors, direction, threat score.

Address attributes come from one lookup table over the distinct addresses
(see intel.py), joined back twice (source, destination). Everything else is a
column expression on the alert row. Adaptive execution broadcasts the lookup
when its measured size is small and otherwise splits the skewed partitions of
very busy sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertflow import rules, schemas
from alertflow.functions import net
from alertflow.operators import intel


def technique_tags(event_type: Column) -> Column:
    """Ordered ATT&CK tags for an exact event type, with the default tag."""
    mapping = F.create_map(
        *[
            item
            for event, ids in rules.EVENT_TECHNIQUES.items()
            for item in (F.lit(event), F.array(*[F.lit(rules.technique_tag(t)) for t in ids]))
        ]
    )
    default = F.array(*[F.lit(rules.technique_tag(t)) for t in rules.DEFAULT_TECHNIQUES])
    return F.coalesce(F.try_element_at(mapping, event_type), default)


def risk_factors(source_abuse: Column, source_ip: Column, source_country: Column,
                 destination_port: Column, severity: Column) -> Column:
    """Risk-factor labels in the fixed order; an empty array when none hold."""
    return F.array_compact(
        F.array(
            F.when(source_abuse > 50, F.lit(rules.FACTOR_HIGH_ABUSE)),
            F.when(net.watchlisted(source_ip), F.lit(rules.FACTOR_WATCHLIST)),
            F.when(source_country.isin(*rules.HIGH_RISK_COUNTRIES), F.lit(rules.FACTOR_COUNTRY)),
            F.when(destination_port.isin(*rules.FACTOR_PORTS), F.lit(rules.FACTOR_PORT)),
            F.when(severity.isin(*rules.HIGH_SEVERITIES), F.lit(rules.FACTOR_SEVERITY)),
        )
    )


def threat_score(source_abuse: Column, dest_abuse: Column, source_country: Column,
                 factors: Column, severity: Column) -> Column:
    """Capped 0-100 threat score."""
    total = (
        F.least(F.coalesce(source_abuse, F.lit(0)), F.lit(50))
        + F.least(F.coalesce(dest_abuse, F.lit(0)), F.lit(30))
        + F.when(source_country.isin(*rules.HIGH_RISK_COUNTRIES), 20).otherwise(0)
        + F.when(F.size(factors) >= 3, 15).otherwise(0)
        + F.when(severity.isin(*rules.HIGH_SEVERITIES), 10).otherwise(0)
    )
    return F.least(total, F.lit(100)).cast("int")


def _side(lookup: DataFrame, side: str) -> DataFrame:
    prefix = "src" if side == "source" else "dst"
    return lookup.select(
        F.col("address").alias(f"{side}_ip" if side == "source" else "destination_ip"),
        F.col("is_private").alias(f"_{prefix}_private"),
        F.col("org").alias(f"_{prefix}_org"),
        F.col("country").alias(f"_{prefix}_country"),
        F.col("asn").alias(f"_{prefix}_asn"),
        F.col("abuse_score").alias(f"_{prefix}_abuse"),
    )


def enrich_with_lookup(alerts: DataFrame, lookup: DataFrame, extra_columns: list[str] | None = None) -> DataFrame:
    """Enrich canonical alerts given an address lookup (intel.address_intel).

    Row count is preserved: the lookup has one row per address and both joins
    are left joins. An alert whose lookups fail keeps scores 0 and 'Unknown'.
    extra_columns of `alerts` are carried through after the enriched columns.
    """
    # Source last: the alerts then already lie together by source, as the block decisions need them.
    joined = alerts.join(_side(lookup, "destination"), "destination_ip", "left").join(
        _side(lookup, "source"), "source_ip", "left"
    )
    unknown = F.lit(rules.UNKNOWN)
    src_private = F.coalesce(F.col("_src_private"), F.lit(False))
    dst_private = F.coalesce(F.col("_dst_private"), F.lit(False))
    src_abuse = F.coalesce(F.col("_src_abuse"), F.lit(0)).cast("int")
    dst_abuse = F.coalesce(F.col("_dst_abuse"), F.lit(0)).cast("int")
    src_country = F.coalesce(F.col("_src_country"), unknown)
    factors = risk_factors(src_abuse, F.col("source_ip"), src_country, F.col("destination_port"), F.col("severity"))
    enriched = joined.select(
        *schemas.CANONICAL_COLUMNS,
        F.coalesce(F.col("_src_org"), unknown).alias("source_whois_org"),
        src_country.alias("source_whois_country"),
        F.coalesce(F.col("_src_asn"), unknown).alias("source_whois_asn"),
        F.coalesce(F.col("_dst_org"), unknown).alias("dest_whois_org"),
        F.coalesce(F.col("_dst_country"), unknown).alias("dest_whois_country"),
        src_abuse.alias("source_abuse_score"),
        dst_abuse.alias("dest_abuse_score"),
        technique_tags(F.col("event_type")).alias("mitre_tags"),
        factors.alias("risk_factors"),
        (src_private & dst_private).alias("is_internal_traffic"),
        (~src_private).alias("external_source"),
        (~dst_private).alias("external_dest"),
        *(extra_columns or []),
    )
    return enriched.withColumn(
        "threat_score",
        threat_score(
            F.col("source_abuse_score"), F.col("dest_abuse_score"), F.col("source_whois_country"),
            F.col("risk_factors"), F.col("severity"),
        ),
    ).withColumn("geo_country", F.col("source_whois_country"))


def enrich_alerts(alerts: DataFrame, feed: DataFrame) -> DataFrame:
    """Widen canonical alerts with the 14 enrichment columns.

    Input columns absent from `alerts` are added as nulls first, so a
    malformed batch still enriches (with defaults) instead of failing.
    """
    present = set(alerts.columns)
    conformed = alerts.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schemas.CANONICAL_ALERT_SCHEMA.fields
        ]
    )
    lookup = intel.alert_address_intel(conformed, feed)
    return enrich_with_lookup(conformed, lookup)
