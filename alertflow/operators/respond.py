"""Response: playbook expansion, block decisions, outcomes and response records.

Nothing here sends mail, opens tickets or changes a firewall: each response is
a row for another system to consume. The only cross-row decision is which
alert owns a new block for a source address; it is a min-by aggregation per
address, so a source that sends a large share of all alerts is reduced on
the map side before any shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertflow import rules
from alertflow.functions import net, parsing
from alertflow.operators.normalize import alert_key, as_timestamp

BLOCKED = "blocked"
ALREADY_BLOCKED = "already blocked"
SKIPPED = "skipped"


def playbook_actions(risk_level: Column, playbook: dict | None = None) -> Column:
    """Ordered action list for a level; levels outside the playbook only log.
    Unknown action names are kept here and dropped by the callers."""
    playbook = rules.DEFAULT_PLAYBOOK if playbook is None else playbook
    mapping = F.create_map(
        *[item for level, actions in playbook.items()
          for item in (F.lit(level), F.array(*[F.lit(a) for a in actions]).cast("array<string>"))]
    ) if playbook else F.create_map().cast("map<string,array<string>>")
    fallback = F.array(*[F.lit(a) for a in rules.FALLBACK_ACTIONS])
    return F.coalesce(F.try_element_at(mapping, risk_level), fallback)


def known_actions(actions: Column) -> Column:
    return F.filter(actions, lambda a: a.isin(*rules.KNOWN_ACTIONS))


def expand_playbook(triaged: DataFrame, playbook: dict | None = None) -> DataFrame:
    """One row per alert and known action; step is the 1-based list position."""
    return triaged.select(
        F.col("id").alias("alert_id"),
        "risk_level",
        F.posexplode(playbook_actions(F.col("risk_level"), playbook)).alias("_pos", "action"),
    ).filter(F.col("action").isin(*rules.KNOWN_ACTIONS)).select(
        "alert_id", "risk_level", (F.col("_pos") + 1).cast("int").alias("step"), "action"
    )


def prior_block_ips(prior_blocks: DataFrame) -> DataFrame:
    return prior_blocks.select(F.col("ip").alias("source_ip")).filter(F.col("source_ip").isNotNull()).distinct()


def _with_key(triaged: DataFrame) -> DataFrame:
    """Alerts with their content key; without a run time, all belong to one run."""
    missing = {"alert_key": alert_key(), "triage_timestamp": F.lit(None).cast("timestamp")}
    return triaged.withColumns({name: value for name, value in missing.items() if name not in triaged.columns})


def block_owners(triaged: DataFrame, prior_blocks: DataFrame, playbook: dict | None = None) -> DataFrame:
    """The owning alert of each new block: source_ip, o (struct of the owner).

    Eligible rows have block_ip in their playbook, a source that is not
    exempt and not already on the prior blocklist. The owner is the first
    eligible row in queue order; exact ties go to the smaller content key.
    Rows of several runs, told apart by triage_timestamp, may be given
    together: the earliest run that can block an address does.
    """
    actions = known_actions(playbook_actions(F.col("risk_level"), playbook))
    eligible = (
        _with_key(triaged)
        .filter(F.array_contains(actions, "block_ip"))
        .filter(~net.block_exempt(F.col("source_ip")))
        .join(prior_block_ips(prior_blocks), "source_ip", "left_anti")
    )
    return eligible.groupBy("source_ip").agg(
        F.min(
            F.struct(
                F.col("triage_timestamp"),
                F.col("priority"),
                (-F.col("risk_score")).alias("neg_score"),
                F.col("timestamp"),
                F.col("id"),
                F.col("alert_key"),
                F.col("event_type"),
                F.col("risk_level"),
            )
        ).alias("o")
    ).withColumn("triage_timestamp", F.col("o.triage_timestamp"))


def block_decisions(triaged: DataFrame, prior_blocks: DataFrame, as_of, playbook: dict | None = None,
                    owners: DataFrame | None = None) -> DataFrame:
    """New blocklist rows: ip, alert_id, blocked_timestamp, rule, reason.

    ``owners`` may hold the result of block_owners for the same alerts, if it is needed more than once.

    The firewall rule text is only built for a valid address, so text such as
    'unknown' never reaches a rule.
    """
    owners = block_owners(triaged, prior_blocks, playbook) if owners is None else owners
    versions = net.classify_distinct(owners.select("source_ip"), "source_ip").select(
        "source_ip", F.col("version").alias("_version")
    )
    return owners.join(versions, "source_ip", "left").select(
        F.col("source_ip").alias("ip"),
        F.col("o.id").alias("alert_id"),
        as_timestamp(as_of).alias("blocked_timestamp"),
        F.when(
            F.col("_version").isNotNull(),
            F.concat(F.lit("iptables -A INPUT -s "), F.col("source_ip"), F.lit(" -j DROP")),
        ).alias("rule"),
        F.concat(F.col("o.event_type"), F.lit(" - Risk Level: "), F.col("o.risk_level")).alias("reason"),
    )


def block_status(prior_blocks: DataFrame, owners: DataFrame) -> DataFrame:
    """Per blocked source: whether it was blocked before, and the key of the
    alert that owns its new block. The two sets are disjoint by construction."""
    prior = prior_block_ips(prior_blocks).withColumn("_prior", F.lit(True))
    new = owners.select("source_ip", F.col("o.alert_key").alias("_owner_key"), F.col("triage_timestamp").alias("_owner_at"))
    return prior.unionByName(new, allowMissingColumns=True)


def alert_outcomes(triaged: DataFrame, prior_blocks: DataFrame, as_of, playbook: dict | None = None,
                   keep_columns: bool = False, owners: DataFrame | None = None) -> DataFrame:
    """Per alert: successful actions in playbook order, block outcome, status.

    With keep_columns the triaged columns are carried along (for the
    processed stage table), and source_blocked says whether the alert's source
    is on the blocklist, before or through these alerts; otherwise only the outcome columns are returned.
    ``owners`` is as for block_decisions.
    """
    keyed = _with_key(triaged).withColumn(
        "_actions", known_actions(playbook_actions(F.col("risk_level"), playbook))
    )
    status = block_status(prior_blocks, block_owners(triaged, prior_blocks, playbook) if owners is None else owners)
    joined = keyed.join(status, "source_ip", "left")
    has_block = F.array_contains(F.col("_actions"), "block_ip")
    outcome = (
        F.when(~has_block, F.lit(None).cast("string"))
        .when(net.block_exempt(F.col("source_ip")), F.lit(SKIPPED))
        .when((F.col("_owner_key") == F.col("alert_key")) & F.col("_owner_at").eqNullSafe(F.col("triage_timestamp")), F.lit(BLOCKED))
        .otherwise(F.lit(ALREADY_BLOCKED))
    )
    with_outcome = joined.withColumn("block_outcome", outcome).withColumn(
        "actions_taken",
        F.when(F.col("block_outcome") == SKIPPED, F.array_remove(F.col("_actions"), "block_ip")).otherwise(
            F.col("_actions")
        ),
    )
    result = (
        with_outcome.withColumn(
            "action_status",
            F.when(F.size(F.col("actions_taken")) > 0, F.lit("Completed")).otherwise(F.lit("Failed")),
        )
        .withColumn("action_timestamp", as_timestamp(as_of))
        .withColumn("source_blocked", F.col("_prior").isNotNull() | (
            F.col("_owner_key").isNotNull() & ~F.coalesce(F.col("_owner_at") > F.col("triage_timestamp"), F.lit(False))))
        .drop("_prior", "_owner_key", "_owner_at")
    )
    if keep_columns:
        return result
    return result.select(
        "id", "risk_level", "source_ip", "actions_taken", "block_outcome", "action_status", "action_timestamp"
    )


def action_audit(outcomes: DataFrame, as_of) -> DataFrame:
    """One audit row per attempted action (skipped blocks included).

    `outcomes` must carry id, risk_level, source_ip, _actions (the playbook's
    known actions) and block_outcome, as alert_outcomes(keep_columns=True)
    gives.
    """
    exploded = outcomes.select(
        as_timestamp(as_of).alias("timestamp"),
        F.col("id").alias("alert_id"),
        "source_ip",
        "block_outcome",
        F.posexplode(F.col("_actions")).alias("_pos", "action"),
    )
    details = (
        F.when(F.col("action") == "block_ip",
               F.concat(F.lit("Block source "), F.col("source_ip"), F.lit(": "), F.col("block_outcome")))
        .otherwise(F.concat(F.lit("Ran "), F.col("action"), F.lit(" for alert "), F.col("alert_id")))
    )
    return exploded.select(
        "timestamp",
        "alert_id",
        (F.col("_pos") + 1).cast("int").alias("step"),
        "action",
        details.alias("details"),
        F.lit("Success").alias("status"),
        F.when(F.col("action") == "block_ip", F.col("block_outcome")).otherwise(F.lit("done")).alias("outcome"),
    )


def _with_action(triaged: DataFrame, action: str, playbook: dict | None) -> DataFrame:
    return triaged.filter(F.array_contains(known_actions(playbook_actions(F.col("risk_level"), playbook)), action))


def alert_log_lines(triaged: DataFrame, as_of, playbook: dict | None = None) -> DataFrame:
    """'<run time ISO> - {json of id, event_type, source_ip, risk_level, risk_score}'."""
    run_time = as_timestamp(as_of)
    payload = F.to_json(F.struct("id", "event_type", "source_ip", "risk_level", "risk_score"))
    return _with_action(triaged, "log", playbook).select(
        F.col("id").alias("alert_id"),
        run_time.alias("logged_at"),
        F.concat(F.date_format(run_time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit(" - "), payload).alias("line"),
    )


def monitoring_queue(triaged: DataFrame, as_of, playbook: dict | None = None) -> DataFrame:
    return _with_action(triaged, "monitor", playbook).select(
        F.col("id").alias("alert_id"), "source_ip", "event_type", "risk_level", "timestamp",
        as_timestamp(as_of).alias("monitoring_start"),
    )


def notification_outbox(triaged: DataFrame, as_of, recipients: list[str], playbook: dict | None = None) -> DataFrame:
    """Rendered email notifications; another system sends them."""
    def listing(col: str) -> Column:
        return F.when(F.size(F.col(col)) > 0, F.array_join(F.col(col), ", ")).otherwise(F.lit("None"))

    body = F.format_string(
        "Security alert %s\nEvent type: %s\nRisk level: %s\nRisk score: %s\n"
        "Source IP: %s\nDestination IP: %s\nEvent time: %s\nDescription: %s\n"
        "Risk factors: %s\nATT&CK techniques: %s\n",
        F.col("id"), F.col("event_type"), F.col("risk_level"), F.col("risk_score").cast("string"),
        F.col("source_ip"), F.col("destination_ip"),
        F.date_format(F.col("timestamp"), "yyyy-MM-dd HH:mm:ss"), F.col("description"),
        listing("risk_factors"), listing("mitre_tags"),
    )
    return _with_action(triaged, "email_alert", playbook).select(
        F.col("id").alias("alert_id"),
        F.array(*[F.lit(r) for r in recipients]).cast("array<string>").alias("recipients"),
        F.concat(F.lit("SOC Alert: "), F.col("event_type"), F.lit(" - "), F.col("risk_level"), F.lit(" Risk")).alias("subject"),
        body.alias("body"),
        as_timestamp(as_of).alias("queued_at"),
    )


def incident_tickets(triaged: DataFrame, as_of, playbook: dict | None = None) -> DataFrame:
    run_time = as_timestamp(as_of)
    return _with_action(triaged, "create_ticket", playbook).select(
        F.concat(F.lit("INC-"), F.date_format(run_time, "yyyyMMdd"), F.lit("-"), F.col("id")).alias("ticket_id"),
        F.col("id").alias("alert_id"),
        F.concat(F.col("event_type"), F.lit(" - "), F.col("source_ip")).alias("title"),
        "description",
        F.col("priority").cast("int").alias("priority"),
        "risk_level",
        "risk_score",
        "source_ip",
        "destination_ip",
        run_time.alias("created_timestamp"),
        F.lit("Open").alias("status"),
        F.lit("SOC Team").alias("assigned_to"),
        "mitre_tags",
        "risk_factors",
    )


def quarantine_list(triaged: DataFrame, as_of, playbook: dict | None = None) -> DataFrame:
    """Destination hosts of alerts whose playbook holds quarantine (none by default)."""
    return _with_action(triaged, "quarantine", playbook).select(
        F.col("destination_ip").alias("host_ip"),
        F.col("id").alias("alert_id"),
        as_timestamp(as_of).alias("quarantine_timestamp"),
        F.concat(F.col("event_type"), F.lit(" - "), F.col("description")).alias("reason"),
    )


def playbook_with_quarantine(levels, playbook: dict | None = None) -> dict:
    """The playbook with quarantine appended for the given levels."""
    base = dict(rules.DEFAULT_PLAYBOOK if playbook is None else playbook)
    for level in levels:
        base[level] = tuple(base.get(level, rules.FALLBACK_ACTIONS)) + ("quarantine",)
    return base


def merge_blocklist(prior_blocks: DataFrame, new_blocks: DataFrame) -> DataFrame:
    """Upsert new blocks into the durable blocklist: one row per ip text.

    A prior row always wins over a new one; among prior rows of an address
    the earliest block wins (ties: smaller alert id, nulls last).
    """
    prior = (
        prior_blocks.filter(F.col("ip").isNotNull())
        .withColumn("_at", parsing.parse_time_value(F.col("blocked_timestamp")))
        .groupBy("ip")
        .agg(
            F.min(
                F.struct(
                    F.col("_at").isNull().alias("n1"), F.col("_at").alias("at"),
                    F.col("alert_id").isNull().alias("n2"), F.col("alert_id").alias("alert_id"),
                    F.col("rule").alias("rule"), F.col("reason").alias("reason"),
                )
            ).alias("p")
        )
        .select(
            "ip", F.col("p.alert_id").alias("alert_id"), F.col("p.at").alias("blocked_at"),
            F.col("p.rule").alias("rule"), F.col("p.reason").alias("reason"), F.lit("prior").alias("origin"),
        )
    )
    fresh = new_blocks.join(prior.select("ip"), "ip", "left_anti").select(
        "ip", "alert_id", F.col("blocked_timestamp").alias("blocked_at"), "rule", "reason",
        F.lit("new").alias("origin"),
    )
    return prior.unionByName(fresh)
