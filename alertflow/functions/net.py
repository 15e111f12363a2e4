"""Address parsing and classification on Spark columns.

Spark has no IP type, so addresses are validated with regular expressions and
turned into fixed-width keys that compare like numbers:

* IPv4: a dotted quad of decimal octets 0-255 without leading zeros; its key is
  the 32-bit value as a long.
* IPv6: eight groups of one to four hex digits, at most one '::', and an
  optional dotted-quad tail; its key is the 128-bit value as 32 lower-case hex
  digits, so string order is numeric order.

Both also have a bit string ('0'/'1', 32 or 128 characters), whose prefixes are
the network keys used for longest-prefix matching.

The IPv6 steps use higher-order functions and are added as staged columns
(each intermediate value computed once), so callers apply them to *distinct*
address texts and join the result back, not to every alert row.
"""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertflow import rules

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
IPV4_PATTERN = rf"^{_IPV4}\z"
_HEX4 = "[0-9A-Fa-f]{1,4}"
_IPV6_FULL = rf"^({_HEX4}:){{7}}{_HEX4}\z"
_IPV6_COMPRESSED = rf"^(({_HEX4}:){{0,6}}{_HEX4})?::(({_HEX4}:){{0,6}}{_HEX4})?\z"
_IPV4_TAIL = rf"^([0-9A-Fa-f:]*:)({_IPV4})\z"

MAPPED_PREFIX_HEX = "00000000000000000000ffff"


def is_ipv4(text: Column) -> Column:
    """True when the text is a valid dotted quad; false for null."""
    return F.coalesce(text.rlike(IPV4_PATTERN), F.lit(False))


def ipv4_to_long(text: Column) -> Column:
    """32-bit value of a valid dotted quad; null when the text is not one."""
    parts = F.split(text, r"\.")
    value = (
        F.get(parts, 0).cast("long") * 16777216
        + F.get(parts, 1).cast("long") * 65536
        + F.get(parts, 2).cast("long") * 256
        + F.get(parts, 3).cast("long")
    )
    return F.when(is_ipv4(text), value)


def _ipv4_tail_as_groups(text: Column) -> Column:
    """Rewrite a trailing dotted quad of an IPv6 text as two hex groups."""
    head = F.regexp_extract(text, _IPV4_TAIL, 1)
    tail_value = ipv4_to_long(F.regexp_extract(text, _IPV4_TAIL, 2))
    high = F.lower(F.hex(F.shiftright(tail_value, 16)))
    low = F.lower(F.hex(tail_value.bitwiseAND(F.lit(65535))))
    return F.when(text.rlike(_IPV4_TAIL), F.concat(head, high, F.lit(":"), low)).otherwise(text)


def _groups(part: Column) -> Column:
    return F.when(part == "", F.array().cast("array<string>")).otherwise(F.split(part, ":"))


def with_ipv6_hex(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add out_col: 32 lower-case hex digits for valid IPv6 text (any case,
    '::' and a dotted-quad tail allowed), null for anything else."""
    staged = (
        # Only text with a colon can be IPv6; everything else skips the work.
        df.withColumn("_v6plain", F.when(F.col(text_col).contains(":"), _ipv4_tail_as_groups(F.col(text_col))))
        .withColumns({
            "_v6halves": F.split(F.col("_v6plain"), "::"),
            "_v6full": F.coalesce(F.col("_v6plain").rlike(_IPV6_FULL), F.lit(False)),
        })
        .withColumns({
            "_v6left": _groups(F.get(F.col("_v6halves"), 0)),
            "_v6right": _groups(F.coalesce(F.get(F.col("_v6halves"), 1), F.lit(""))),
        })
        .withColumn(
            "_v6ok",
            F.col("_v6full")
            | F.coalesce(
                F.col("_v6plain").rlike(_IPV6_COMPRESSED)
                & ((F.size(F.col("_v6left")) + F.size(F.col("_v6right"))) <= 7),
                F.lit(False),
            ),
        )
    )
    groups = F.when(F.col("_v6full"), F.split(F.col("_v6plain"), ":")).otherwise(
        F.concat(
            F.col("_v6left"),
            F.array_repeat(F.lit("0"), F.lit(8) - F.size(F.col("_v6left")) - F.size(F.col("_v6right"))),
            F.col("_v6right"),
        )
    )
    hex32 = F.array_join(F.transform(groups, lambda g: F.lpad(F.lower(g), 4, "0")), "")
    return staged.withColumn(out_col, F.when(F.col("_v6ok"), hex32)).drop(
        "_v6plain", "_v6halves", "_v6left", "_v6right", "_v6full", "_v6ok"
    )


def _v4_range(cidr: str) -> tuple[int, int]:
    net = ipaddress.ip_network(cidr)
    return int(net.network_address), int(net.broadcast_address)


def _v6_range(cidr: str) -> tuple[str, str]:
    net = ipaddress.ip_network(cidr)
    return f"{int(net.network_address):032x}", f"{int(net.broadcast_address):032x}"


def _in_v4_ranges(value: Column, cidrs) -> Column:
    cond = F.lit(False)
    for cidr in cidrs:
        lo, hi = _v4_range(cidr)
        cond = cond | value.between(lo, hi)
    return cond


def _in_v6_ranges(hex32: Column, cidrs) -> Column:
    cond = F.lit(False)
    for cidr in cidrs:
        lo, hi = _v6_range(cidr)
        cond = cond | hex32.between(F.lit(lo), F.lit(hi))
    return cond


def ipv4_long_is_private(value: Column) -> Column:
    return _in_v4_ranges(value, rules.PRIVATE_IPV4_NETWORKS) & ~_in_v4_ranges(
        value, rules.PUBLIC_IPV4_EXCEPTIONS
    )


def ipv6_hex_is_private(hex32: Column) -> Column:
    """IPv6 special-purpose test; IPv4-mapped addresses follow the IPv4 list."""
    mapped = hex32.startswith(MAPPED_PREFIX_HEX)
    mapped_v4 = F.conv(F.substring(hex32, 25, 8), 16, 10).cast("long")
    native = _in_v6_ranges(hex32, rules.PRIVATE_IPV6_NETWORKS) & ~_in_v6_ranges(
        hex32, rules.PUBLIC_IPV6_EXCEPTIONS
    )
    return F.when(mapped, ipv4_long_is_private(mapped_v4)).otherwise(native)


def address_bits(version: Column, v4: Column, v6hex: Column) -> Column:
    """The address as a '0'/'1' string: 32 characters for IPv4, 128 for IPv6."""
    v4_bits = F.lpad(F.conv(v4.cast("string"), 10, 2), 32, "0")
    v6_bits = F.concat(
        F.lpad(F.conv(F.substring(v6hex, 1, 16), 16, 2), 64, "0"),
        F.lpad(F.conv(F.substring(v6hex, 17, 16), 16, 2), 64, "0"),
    )
    return F.when(version == 4, v4_bits).when(version == 6, v6_bits)


def classify_addresses(df: DataFrame, text_col: str = "address", keep_hex: bool = False) -> DataFrame:
    """Add version, is_private and the match key for an address text column.

    Columns added: version (int, null if invalid), is_private (boolean, false
    if invalid), ip_bits (bit string, null if invalid), and with keep_hex the
    IPv6 hex key as v6hex.
    """
    staged = with_ipv6_hex(df, text_col, "_v6hex").withColumn("_v4", ipv4_to_long(F.col(text_col)))
    version = F.when(F.col("_v4").isNotNull(), F.lit(4)).when(F.col("_v6hex").isNotNull(), F.lit(6))
    private = (
        F.when(F.col("_v4").isNotNull(), ipv4_long_is_private(F.col("_v4")))
        .when(F.col("_v6hex").isNotNull(), ipv6_hex_is_private(F.col("_v6hex")))
        .otherwise(F.lit(False))
    )
    result = (
        staged.withColumns({"version": version.cast("int"), "is_private": private})
        .withColumn("ip_bits", address_bits(F.col("version"), F.col("_v4"), F.col("_v6hex")))
        .drop("_v4")
    )
    return result.withColumnRenamed("_v6hex", "v6hex") if keep_hex else result.drop("_v6hex")


def classify_distinct(df: DataFrame, text_col: str = "address", keep_hex: bool = False) -> DataFrame:
    """One row per distinct address text with version, is_private and ip_bits.

    The classification is computed below the grouping that makes the texts
    distinct, and read back through aggregate functions. Later filters and
    join keys on these columns then stop at the aggregation instead of being
    rewritten into (and multiplying) the parsing expressions underneath.
    """
    staged = classify_addresses(df.select(text_col).distinct(), text_col, keep_hex=keep_hex)
    outputs = ["version", "is_private", "ip_bits"] + (["v6hex"] if keep_hex else [])
    return staged.groupBy(text_col).agg(*[F.max(c).alias(c) for c in outputs])


def with_version(df: DataFrame, text_col: str, out_col: str = "version") -> DataFrame:
    """Add out_col: 4 for a valid dotted quad, 6 for valid IPv6 text, else null."""
    staged = with_ipv6_hex(df, text_col, "_v6hex")
    version = F.when(is_ipv4(F.col(text_col)), F.lit(4)).when(F.col("_v6hex").isNotNull(), F.lit(6))
    return staged.withColumn(out_col, version.cast("int")).drop("_v6hex")


def with_ipv6_text(df: DataFrame, hex_col: str, out_col: str) -> DataFrame:
    """Add out_col: canonical IPv6 text of a 32-hex-digit column (lower case,
    no leading zeros, the leftmost longest run of two or more zero groups
    written as '::')."""
    groups = F.transform(
        F.sequence(F.lit(0), F.lit(7)),
        lambda i: F.regexp_replace(F.substring(F.col(hex_col), i * 4 + 1, 4), "^0+(?=.)", ""),
    )
    staged = df.withColumn("_v6joined", F.array_join(groups, ":")).withColumn(
        "_v6framed", F.concat(F.lit(":"), F.col("_v6joined"), F.lit(":"))
    )
    run = F.lit(0)
    for length in range(2, 9):
        run = F.when(F.instr(F.col("_v6framed"), ":0" * length + ":") > 0, F.lit(length)).otherwise(run)
    staged = (
        staged.withColumn("_v6run", run)
        .withColumn("_v6pattern", F.concat(F.repeat(F.lit(":0"), F.col("_v6run")), F.lit(":")))
        .withColumn("_v6pos", F.instr(F.col("_v6framed"), F.col("_v6pattern")))
    )
    framed, pos = F.col("_v6framed"), F.col("_v6pos")
    tail_start = pos + F.length(F.col("_v6pattern"))
    left = F.when(pos > 1, F.substring(framed, F.lit(2), pos - 2)).otherwise(F.lit(""))
    right = F.when(
        tail_start <= F.length(framed), F.substring(framed, tail_start, F.length(framed) - tail_start)
    ).otherwise(F.lit(""))
    text = F.when(F.col("_v6run") >= 2, F.concat(left, F.lit("::"), right)).otherwise(F.col("_v6joined"))
    return staged.withColumn(out_col, F.when(F.col(hex_col).isNotNull(), text)).drop(
        "_v6joined", "_v6framed", "_v6run", "_v6pattern", "_v6pos"
    )


def block_exempt(text: Column, prefixes=rules.BLOCK_EXEMPT_PREFIXES) -> Column:
    """True when the address text starts with a protected prefix (case-sensitive, untrimmed)."""
    cond = F.lit(False)
    for prefix in prefixes:
        cond = cond | text.startswith(prefix)
    return F.coalesce(cond, F.lit(False))


def watchlisted(text: Column, fragments=rules.WATCHLIST_FRAGMENTS) -> Column:
    """True when any watchlist fragment occurs anywhere in the address text."""
    cond = F.lit(False)
    for fragment in fragments:
        cond = cond | text.contains(fragment)
    return F.coalesce(cond, F.lit(False))


def allowlisted(text: Column, allowlist=rules.RESOLVER_ALLOWLIST) -> Column:
    """True when the address text equals an allowlisted resolver exactly."""
    return F.coalesce(text.isin(list(allowlist)), F.lit(False))
