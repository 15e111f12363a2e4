"""Hosts reached from blocked addresses against a walk over the traffic in time order."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from alertflow import session
from alertflow.operators import spread

START = datetime(2025, 6, 1)


def walk(events, blocked, hosts):
    """Earliest times by going through instants in order; hosts reached at an instant count from the next one on."""
    reached = {}
    for now in sorted({t for _, _, t in events}):
        new = set()
        for source, destination, t in events:
            if t == now:
                new |= {a for a, b in ((source, destination), (destination, source)) if a in hosts and b in blocked}
                new |= {destination} if destination in hosts and source in reached else set()
        reached |= {a: now for a in new if a not in reached}
    direct = {a for s, d, _ in events for a, b in ((s, d), (d, s)) if a in hosts and b in blocked}
    onward = lambda a: len({d for s, d, t in events if s == a and d != a and d in hosts and t > reached[a]})
    return sorted((a, START + timedelta(minutes=t), a in direct, onward(a)) for a, t in reached.items())


def test_reached_hosts_equal_a_walk_in_time_order(spark):
    session.checkpoint_root(spark)
    hosts, blocked = [f"10.0.0.{i}" for i in range(30)], ["8.8.8.8"]
    rng = random.Random(8)
    events = [(rng.choice(hosts), rng.choice(hosts), rng.randrange(1, 60)) for _ in range(90)]
    events += [("8.8.8.8", hosts[0], 2), (hosts[1], "8.8.8.8", 40), ("127.0.0.1", "8.8.8.8", 1), ("127.0.0.1", hosts[2], 3), ("9.9.9.9", hosts[3], 1)]
    events += [(f"10.1.0.{i}", f"10.1.0.{i + 1}", 10 + i) for i in range(12)] + [("8.8.8.8", "10.1.0.0", 9), ("10.1.0.12", "10.1.0.13", 21)]
    hosts += [f"10.1.0.{i}" for i in range(14)]
    table = spark.createDataFrame([(s, d, START + timedelta(minutes=t)) for s, d, t in events], "source_ip string, destination_ip string, timestamp timestamp")
    got = spread.reached_hosts(table, spark.createDataFrame([(b,) for b in blocked], "address string"))
    assert sorted(tuple(r) for r in got.collect()) == walk(events, blocked, set(hosts))
    assert spread.reached_hosts(table.limit(0), spark.createDataFrame([], "address string")).count() == 0


def test_addresses_that_name_no_host_are_left_out(spark):
    texts = ["10.0.0.1", "127.0.0.1", "0.0.0.0", "::", "::1", "0:0:0:0:0:0:0:1", "::ffff:127.0.0.1", "::ffff:10.0.0.1", "fe80::1", "8.8.8.8", "unknown"]
    got = spread.internal_hosts(spark.createDataFrame([(t,) for t in texts], "address string")).select(F.sort_array(F.collect_list("address"))).first()[0]
    assert got == ["10.0.0.1", "::ffff:10.0.0.1", "fe80::1"]
