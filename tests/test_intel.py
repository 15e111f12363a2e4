"""Feed cleaning and the longest-prefix lookup against a brute-force match."""

from __future__ import annotations

import datetime as dt
import ipaddress

from alertflow.operators import intel

T0 = dt.datetime(2025, 5, 1)
T1 = dt.datetime(2025, 6, 1)

# Made-up feed rows for the test, including malformed and repeated networks.
FEED = [
    ("185.220.0.0/16", "Org A", "AS1", "RU", 100, "hosting", T0),
    ("93.184.0.0/16", "Org B", "AS2", "US", 1, "isp", T0),
    ("93.184.33.0/24", "Org C", None, "DE", 80, "isp", T0),
    ("93.184.33.7/32", "Org D", "AS4", None, 101, "vpn", T0),
    (" 94.102.0.0/16 ", "Org E", "AS5", "US", 91, "isp", T0),
    ("94.102.0.0/16", "Org F", "AS6", "NL", 20, "isp", T1),
    ("10.0.0.0/8", "Org G", "AS7", "DE", 99, "isp", T0),
    ("8.8.0.0/16", "Org H", "AS8", "DE", 99, "isp", T0),
    ("2A0B:4D07::/32", "Org I", "AS9", "SE", 40, "hosting", T0),
    ("1.2.3.4/24", "Bad host bits", "AS0", "XX", 1, "x", T0),
    ("185.220.0.0", "No length", "AS0", "XX", 1, "x", T0),
    ("300.1.0.0/16", "Bad octet", "AS0", "XX", 1, "x", T0),
    ("2a0b:12345::/32", "Bad group", "AS0", "XX", 1, "x", T0),
    ("n/a", "Junk", None, None, None, None, T0),
]
ADDRESSES = [
    "185.220.1.2", "93.184.33.7", "93.184.33.8", "93.184.1.1", "94.102.5.5", "10.1.1.1", "8.8.8.8", "8.8.4.4",
    "2a0b:4d07:1::5", "2A0B:4D07::9", "151.101.1.1", "unknown", " 185.220.1.2", "::ffff:185.220.1.2", "",
]
SCHEMA = "cidr string, org string, asn string, country string, abuse_score int, category string, updated_at timestamp"


def test_clean_feed(spark):
    clean = {r["network"]: r for r in intel.clean_intel_feed(spark.createDataFrame(FEED, SCHEMA)).collect()}
    assert set(clean) == {
        "185.220.0.0/16", "93.184.0.0/16", "93.184.33.0/24", "93.184.33.7/32", "94.102.0.0/16", "10.0.0.0/8",
        "8.8.0.0/16", "2a0b:4d07::/32",
    }
    assert clean["94.102.0.0/16"]["org"] == "Org F"
    assert clean["93.184.33.7/32"]["abuse_score"] == 100


def test_malformed_rows_have_reasons(spark):
    # Made-up malformed networks, on top of those of the shared feed.
    more = [(c, "Org", None, None, None, None, T0) for c in ("45.33.0.0/40", "45.33.0.0/x", "45.33.0.0/", "/16", None, "n/a")]
    got = sorted((r["cidr"] or "", r["reason"]) for r in intel.malformed_intel_rows(spark.createDataFrame(FEED + more, SCHEMA)).collect())
    assert got == sorted([
        ("1.2.3.4/24", "host bits set"), ("185.220.0.0", "no length"), ("300.1.0.0/16", "bad address"),
        ("2a0b:12345::/32", "bad address"), ("n/a", "bad address"), ("n/a", "bad address"), ("45.33.0.0/40", "bad length"),
        ("45.33.0.0/x", "bad length"), ("45.33.0.0/", "bad length"), ("/16", "bad address"), ("", "no length"),
    ])


def test_uncovered_addresses(spark):
    pairs = [
        ("151.101.1.1", "151.101.1.1"), ("151.101.1.1", "10.0.0.1"), ("185.220.1.2", "151.101.1.1"), ("8.8.8.8", "unknown"),
        ("::ffff:93.184.1.1", "2a0b:4d07::1"), ("2001:4860::1", "93.184.33.7"), ("2001:4860:0::1", ""),
    ]
    alerts = spark.createDataFrame(pairs, "source_ip string, destination_ip string")
    lookup = intel.alert_address_intel(alerts, spark.createDataFrame(FEED, SCHEMA))
    got = {r["address"]: tuple(r)[1:] for r in intel.uncovered_addresses(alerts, lookup).collect()}
    private_mapped = ipaddress.ip_address("::ffff:93.184.1.1").is_private
    want = {"151.101.1.1": (4, 2, 2, 3), "2001:4860::1": (6, 1, 0, 1), "2001:4860:0::1": (6, 1, 0, 1)}
    assert got == want | ({} if private_mapped else {"::ffff:93.184.1.1": (6, 1, 0, 1)})


def _brute(address, networks):
    try:
        ip = ipaddress.ip_address(address)
    except ValueError:
        return None
    if address.strip() != address:
        return None
    best = None
    for net_text, row in networks.items():
        network = ipaddress.ip_network(net_text)
        if network.version == ip.version and ip in network:
            if best is None or network.prefixlen > best[0]:
                best = (network.prefixlen, net_text, row)
    return best


def test_longest_prefix_lookup(spark):
    feed = spark.createDataFrame(FEED, SCHEMA)
    networks = {r["network"]: r for r in intel.clean_intel_feed(feed).collect()}
    addresses = spark.createDataFrame([(a,) for a in ADDRESSES], "address string")
    got = {r["address"]: r for r in intel.address_intel(addresses, intel.intel_networks(feed)).collect()}
    allow = {"8.8.8.8": ("Google LLC", "US", "AS15169", "Public DNS Service")}
    for address in ADDRESSES:
        row = got[address]
        try:
            private = ipaddress.ip_address(address).is_private and address.strip() == address
        except ValueError:
            private = False
        if private:
            assert (row["org"], row["country"], row["asn"], row["network"]) == (
                "Internal Network", "Local", "AS-INTERNAL", "Private Network")
            assert row["abuse_score"] == 0 and row["matched_network"] is None
            continue
        if address in allow:
            assert (row["org"], row["country"], row["asn"], row["network"]) == allow[address]
            assert row["abuse_score"] == 0
            continue
        best = _brute(address, networks)
        if best is None:
            assert (row["org"], row["network"], row["abuse_score"], row["matched_network"]) == (
                "Unknown", "Unknown", 0, None), address
        else:
            _, net_text, feed_row = best
            assert row["network"] == net_text and row["matched_network"] == net_text, address
            assert row["org"] == (feed_row["org"] or "Unknown")
            assert row["country"] == (feed_row["country"] or "Unknown")
            assert row["asn"] == (feed_row["asn"] or "Unknown")
            assert row["abuse_score"] == (feed_row["abuse_score"] or 0)


def test_lookup_classifies_addresses_in_one_pass(spark):
    feed = spark.createDataFrame(FEED, "cidr string, org string, asn string, country string, abuse_score int, category string, updated_at timestamp")
    addresses = spark.range(1000).selectExpr("concat('93.184.33.', id % 256) as address")
    lookup = intel.address_intel(addresses, intel.intel_networks(feed))
    assert lookup._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 1000") == 1
    found = {r["address"]: r["matched_network"] for r in lookup.collect()}
    assert len(found) == 256
    assert found["93.184.33.7"] == "93.184.33.7/32" and found["93.184.33.8"] == "93.184.33.0/24"
