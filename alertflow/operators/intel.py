"""Network ownership and reputation: feed cleaning and longest-prefix lookup.

The feed is keyed by CIDR. Each usable row becomes (version, prefix_len,
prefix_bits), where prefix_bits is the network's first prefix_len address
bits. An address then matches a network by *equality* on its own first
prefix_len bits, so the lookup is a hash join rather than a range (nested
loop) join:

* every distinct address is paired with the distinct prefix lengths of its
  version present in the feed (at most 33 for IPv4 and 129 for IPv6, so the
  length table has a proven size bound and is broadcast);
* the pairs equi-join the feed on (version, prefix_len, prefix_bits);
* the longest match per address wins (a partial aggregation by address).

Lookups run once per distinct address, never per alert row; the alert tables
join the result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertflow import rules
from alertflow.functions import net

_CIDR_PATTERN = r"^([^/]+)/([0-9]{1,3})\z"
NO_LENGTH = "no length"


def _cidr_keys(cidrs: DataFrame) -> DataFrame:
    """Parse distinct trimmed CIDR texts (column _cidr) into match keys.

    Output per _cidr: usable, reason (why it is not usable), version,
    prefix_len, network, prefix_bits. The keys are read back through an aggregation, which keeps later filters from
    being rewritten into the parsing expressions.
    """
    staged = cidrs.withColumn("_addr", F.substring_index(F.col("_cidr"), "/", 1)).withColumn(
        "_len", F.when(F.col("_cidr").rlike(_CIDR_PATTERN), F.regexp_extract(F.col("_cidr"), _CIDR_PATTERN, 2).cast("int"))
    )
    staged = net.classify_addresses(staged, "_addr", keep_hex=True)
    staged = net.with_ipv6_text(staged, "v6hex", "_v6text")
    max_len = F.when(F.col("version") == 4, 32).when(F.col("version") == 6, 128)
    host_bits_clear = F.substring(F.col("ip_bits"), F.col("_len") + 1, 128).rlike(r"^0*\z")
    staged = staged.withColumn(
        "usable",
        F.coalesce(F.col("version").isNotNull() & F.col("_len").between(0, max_len) & host_bits_clear, F.lit(False)),
    )
    reason = (
        F.when(~F.col("_cidr").contains("/"), F.lit(NO_LENGTH))
        .when(F.col("version").isNull(), F.lit("bad address"))
        .when(~F.coalesce(F.col("_len").between(0, max_len), F.lit(False)), F.lit("bad length"))
        .otherwise(F.lit("host bits set"))
    )
    address_text = F.when(F.col("version") == 4, F.col("_addr")).otherwise(F.col("_v6text"))
    keyed = staged.select(
        "_cidr",
        "usable",
        F.when(~F.col("usable"), reason).alias("reason"),
        F.when(F.col("usable"), F.col("version")).alias("version"),
        F.when(F.col("usable"), F.col("_len")).alias("prefix_len"),
        F.when(F.col("usable"), F.concat(address_text, F.lit("/"), F.col("_len").cast("string"))).alias("network"),
        F.when(F.col("usable"), F.substring(F.col("ip_bits"), 1, F.col("_len"))).alias("prefix_bits"),
    )
    outputs = ["usable", "reason", "version", "prefix_len", "network", "prefix_bits"]
    return keyed.groupBy("_cidr").agg(*[F.max(c).alias(c) for c in outputs])


def _feed_keys(feed: DataFrame) -> DataFrame:
    """Every feed row with its parsed CIDR keys (usable false if malformed)."""
    rows = feed.withColumn("_cidr", F.regexp_replace(F.col("cidr"), r"^\s+|\s+$", ""))
    keys = _cidr_keys(rows.select("_cidr").filter(F.col("_cidr").isNotNull()).distinct())
    return (
        rows.join(keys, "_cidr", "left")
        .withColumn("usable", F.coalesce(F.col("usable"), F.lit(False)))
        .drop("_cidr")
    )


def intel_networks(feed: DataFrame) -> DataFrame:
    """One usable row per network, with match keys.

    Columns: network, prefix_len, org, asn, country, abuse_score, category,
    updated_at, version, prefix_bits. The latest updated_at wins; ties go to
    the higher abuse score (null lowest), then the smaller org.
    """
    keyed = _feed_keys(feed).filter(F.col("usable"))
    latest_first = Window.partitionBy("network").orderBy(
        F.col("updated_at").desc_nulls_last(),
        F.col("abuse_score").desc_nulls_last(),
        F.col("org").asc_nulls_last(),
    )
    return (
        keyed.withColumn("_pick", F.row_number().over(latest_first))
        .filter(F.col("_pick") == 1)
        .select(
            "network",
            "prefix_len",
            "org",
            "asn",
            "country",
            F.least(F.greatest(F.col("abuse_score"), F.lit(0)), F.lit(100)).cast("int").alias("abuse_score"),
            "category",
            "updated_at",
            "version",
            "prefix_bits",
        )
    )


def clean_intel_feed(feed: DataFrame) -> DataFrame:
    """The cleaned feed: one valid row per canonical network."""
    return intel_networks(feed).drop("version", "prefix_bits")


def malformed_intel_rows(feed: DataFrame) -> DataFrame:
    """Feed rows that the cleaned feed leaves out because their CIDR is malformed,
    with the reason. Repeated rows stay; an absent CIDR has no length."""
    rows = _feed_keys(feed).filter(~F.col("usable"))
    return rows.select("cidr", F.coalesce("reason", F.lit(NO_LENGTH)).alias("reason"), "org", "updated_at")


def uncovered_addresses(alerts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Public alert addresses that no feed network covers, with the number of
    alerts carrying each as source, as destination and on either side.

    `lookup` is address_intel over the alerts' addresses. Counts are summed
    on the map side first, so an address in many alerts is no burden.
    """
    def carried(column: str, source: int, destination: int):
        return F.struct(F.col(column).alias("address"), F.lit(source).alias("source"), F.lit(destination).alias("destination"))

    sides = F.when(F.col("source_ip") == F.col("destination_ip"), F.array(carried("source_ip", 1, 1))).otherwise(
        F.array(carried("source_ip", 1, 0), carried("destination_ip", 0, 1))
    )
    counts = alerts.select(F.inline(sides)).groupBy("address").agg(
        F.sum("source").alias("source_alerts"),
        F.sum("destination").alias("destination_alerts"),
        F.count(F.lit(1)).alias("alerts"),
    )
    missed = lookup.filter(
        F.col("version").isNotNull() & ~F.col("is_private") & ~F.col("allowlisted") & F.col("matched_network").isNull()
    )
    return missed.select("address", F.col("version").cast("int").alias("version")).join(counts, "address")


def distinct_alert_addresses(alerts: DataFrame) -> DataFrame:
    """Every address text among source and destination (column 'address').

    Not made distinct here: the classification downstream groups by address,
    which both deduplicates and aggregates partially on the map side.
    """
    return alerts.select(F.explode(F.array(F.col("source_ip"), F.col("destination_ip"))).alias("address")).filter(
        F.col("address").isNotNull()
    )


def record_addresses(records: DataFrame) -> DataFrame:
    """Every address text that normalization can produce from raw records
    (canonical, else alias, else the default), read from the four address
    columns only. A superset of the normalized alerts' addresses: enough for
    the left joins of enrichment without parsing times and numbers first."""
    from alertflow.operators.normalize import chosen_field

    default = F.lit(rules.ALERT_DEFAULTS["source_ip"])
    return records.select(
        F.explode(
            F.array(
                F.coalesce(chosen_field("source_ip"), default),
                F.coalesce(chosen_field("destination_ip"), F.lit(rules.ALERT_DEFAULTS["destination_ip"])),
            )
        ).alias("address")
    )


def address_intel(addresses: DataFrame, networks: DataFrame) -> DataFrame:
    """Resolve distinct addresses against the cleaned feed.

    Precedence: private, then allowlisted resolver, then the longest feed
    network of the same version, else unknown. Output columns: address,
    version, is_private, allowlisted, org, country, asn, network, abuse_score,
    matched_network.
    """
    classified = net.classify_distinct(addresses, "address").withColumn(
        "allowlisted", net.allowlisted(F.col("address"))
    )
    # The lengths to try per address; no other address has any. Each row passes here once, with all it needs later.
    public = F.col("version").isNotNull() & ~F.col("is_private") & ~F.col("allowlisted")
    lengths = networks.groupBy(F.col("version").alias("_of")).agg(F.collect_set("prefix_len").alias("_lengths"))
    tried = classified.join(F.broadcast(lengths), public & (F.col("version") == F.col("_of")), "left").select(
        *classified.columns, F.explode_outer("_lengths").alias("prefix_len")
    ).withColumn("prefix_bits", F.substring(F.col("ip_bits"), 1, F.col("prefix_len")))
    keys = ["version", "prefix_len", "prefix_bits"]
    found = networks.select(*keys, F.col("prefix_len").alias("_found"))
    # Only the length of the longest match is aggregated, a number, so no sort is needed.
    longest = tried.join(found, keys, "left").groupBy(*classified.columns).agg(F.max("_found").alias("prefix_len"))
    joined = longest.withColumn("prefix_bits", F.substring(F.col("ip_bits"), 1, F.col("prefix_len"))).join(
        networks.select(*keys, F.struct("network", "org", "country", "asn", "abuse_score").alias("m")), keys, "left"
    )
    unknown = F.lit(rules.UNKNOWN)
    private_owner = [F.lit(v) for v in rules.PRIVATE_OWNER]

    def allow_value(i: int):
        expr = None
        for address, values in rules.RESOLVER_ALLOWLIST.items():
            cond = F.col("address") == address
            expr = F.when(cond, F.lit(values[i])) if expr is None else expr.when(cond, F.lit(values[i]))
        return expr

    def owner(i: int, matched):
        return (
            F.when(F.col("is_private"), private_owner[i])
            .when(F.col("allowlisted"), allow_value(i))
            .when(F.col("m").isNotNull(), F.coalesce(matched, unknown))
            .otherwise(unknown)
        )

    external_match = ~F.col("is_private") & ~F.col("allowlisted") & F.col("m").isNotNull()
    return joined.select(
        "address",
        "version",
        "is_private",
        "allowlisted",
        owner(0, F.col("m.org")).alias("org"),
        owner(1, F.col("m.country")).alias("country"),
        owner(2, F.col("m.asn")).alias("asn"),
        owner(3, F.col("m.network")).alias("network"),
        F.when(external_match, F.coalesce(F.col("m.abuse_score"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("abuse_score"),
        F.when(external_match, F.col("m.network")).alias("matched_network"),
    )


def alert_address_intel(alerts: DataFrame, feed: DataFrame) -> DataFrame:
    """address_intel over the distinct addresses of canonical alerts."""
    return address_intel(distinct_alert_addresses(alerts), intel_networks(feed))
