"""Address validation and classification against hand-worked cases and
Python's ipaddress module."""

from __future__ import annotations

import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from alertflow.functions import net

# Golden cases: address -> (private, watchlisted, block exempt).
GOLDEN = {
    "10.0.0.15": (True, False, True),
    "10.45.33.7": (True, True, True),
    "185.220.101.42": (False, True, False),
    "145.33.0.1": (False, True, False),
    "172.217.0.1": (False, False, True),
    "172.64.0.1": (False, False, False),
    "127.0.0.1": (True, False, True),
    "169.254.0.1": (True, False, False),
    "203.0.113.100": (True, False, False),
    "100.64.0.1": (False, False, False),
    "0.0.0.0": (True, False, False),
    "fe80::1": (True, False, False),
    "unknown": (False, False, False),
}


def _classify(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "address string")
    rows = net.classify_distinct(df, "address").collect()
    return {r["address"]: (r["version"], r["is_private"]) for r in rows}


def test_golden_addresses(spark):
    df = spark.createDataFrame([(t,) for t in GOLDEN], "address string")
    got = {
        r["address"]: (r["p"], r["w"], r["b"])
        for r in net.classify_distinct(df, "address")
        .select(
            "address",
            F.col("is_private").alias("p"),
            net.watchlisted(F.col("address")).alias("w"),
            net.block_exempt(F.col("address")).alias("b"),
        )
        .collect()
    }
    assert got == GOLDEN


def _expected(text):
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return (None, False)
    if "%" in text:
        return (None, False)
    return (address.version, address.is_private)


ODD = [
    "", " 10.0.0.1", "10.0.0.1 ", "010.001.002.003", "256.1.1.1", "1.2.3", "1.2.3.4.5", "::", "::1",
    "::ffff:10.0.0.1", "::ffff:45.33.9.9", "2001:DB8::5", "2001:db8:0:0:0:0:0:1", "1::2::3", "fe80::57385",
    "2001:0:0:1::1", "2001:1::1", "2001:2::1", "2001:4:112::1", "2001:20::1", "64:ff9b:1::1", "100::1",
    "fc00::1", "2002::1", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3:4:5:6:1.2.3.4",
    "192.0.0.9", "192.0.0.10", "192.0.0.8", "198.19.255.255", "240.0.0.1", "255.255.255.255", "N/A",
]


def test_odd_addresses_match_ipaddress(spark):
    got = _classify(spark, ODD)
    for text in ODD:
        assert got[text] == _expected(text), text


octet = st.integers(min_value=0, max_value=255)
ipv4_text = st.tuples(octet, octet, octet, octet).map(lambda t: ".".join(map(str, t)))
ipv6_text = st.integers(min_value=0, max_value=(1 << 128) - 1).map(lambda v: str(ipaddress.IPv6Address(v)))
special_ipv6 = st.sampled_from(
    ["2001:db8::", "fe80::", "fc00::", "2001::", "64:ff9b:1::", "100::", "2002::", "::ffff:0:0", "2001:20::"]
).flatmap(lambda base: st.integers(0, (1 << 40)).map(lambda v: str(ipaddress.IPv6Address(int(ipaddress.IPv6Address(base)) + v))))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(ipv4_text, ipv6_text, special_ipv6, st.text(alphabet="0123456789abcdef:.", max_size=20)), min_size=1, max_size=60))
def test_classification_matches_ipaddress(spark, texts):
    got = _classify(spark, texts)
    for text in texts:
        assert got[text] == _expected(text), text


def test_ipv6_text_is_canonical(spark):
    texts = ["2001:DB8::/32", "2001:db8:0:0:1:0:0:1", "0:0:0:0:0:0:0:0", "1:0:0:2:0:0:0:3", "fe80::1"]
    df = spark.createDataFrame([(t.split("/")[0],) for t in texts], "a string")
    df = net.with_ipv6_text(net.classify_addresses(df, "a", keep_hex=True), "v6hex", "canon")
    got = {r["a"]: r["canon"] for r in df.collect()}
    for text in texts:
        plain = text.split("/")[0]
        assert got[plain] == str(ipaddress.IPv6Address(plain))
