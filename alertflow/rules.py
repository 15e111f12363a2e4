"""Fixed rule data for enrichment, scoring and response.

Every list here is part of the scoring and response semantics: changing a
value changes results. Callers that need other rules pass their own values to
the operators; these are only the defaults.
"""

from __future__ import annotations

# Source-address fragments on the watchlist. Matching is plain substring
# matching on the address text, so "10.45.33.7" matches "45.33.".
WATCHLIST_FRAGMENTS = ("185.220.", "94.102.", "198.98.", "45.33.", "167.172.", "104.248.")

# Public resolvers with fixed ownership: address -> (org, country, asn, network).
RESOLVER_ALLOWLIST = {
    "8.8.8.8": ("Google LLC", "US", "AS15169", "Public DNS Service"),
    "1.1.1.1": ("Cloudflare Inc.", "US", "AS13335", "Public DNS Service"),
    "208.67.222.222": ("Cloudflare Inc.", "US", "AS13335", "Public DNS Service"),
}

# Ownership given to every private (special-purpose) address.
PRIVATE_OWNER = ("Internal Network", "Local", "AS-INTERNAL", "Private Network")

# Text used when an address has no known owner.
UNKNOWN = "Unknown"

# Source prefixes the block action never blocks. "172.2" and "172.3" have no
# trailing dot, so they also cover e.g. 172.217.0.1.
BLOCK_EXEMPT_PREFIXES = (
    "192.168.", "10.", "172.16.", "172.17.", "172.18.", "172.19.", "172.2", "172.3", "127.",
)

# Special-purpose IPv4 networks treated as private (Python 3.13 ipaddress list).
PRIVATE_IPV4_NETWORKS = (
    "0.0.0.0/8", "10.0.0.0/8", "127.0.0.0/8", "169.254.0.0/16", "172.16.0.0/12",
    "192.0.0.0/24", "192.0.2.0/24", "192.168.0.0/16", "198.18.0.0/15",
    "198.51.100.0/24", "203.0.113.0/24", "240.0.0.0/4",
)
# Addresses inside those networks that are nevertheless public.
PUBLIC_IPV4_EXCEPTIONS = ("192.0.0.9/32", "192.0.0.10/32")

# Special-purpose IPv6 networks treated as private, and the public exceptions.
PRIVATE_IPV6_NETWORKS = (
    "::/128", "::1/128", "64:ff9b:1::/48", "100::/64", "2001::/23", "2001:db8::/32",
    "2002::/16", "fc00::/7", "fe80::/10",
)
PUBLIC_IPV6_EXCEPTIONS = (
    "2001:1::1/128", "2001:1::2/128", "2001:3::/32", "2001:4:112::/48", "2001:20::/28",
    "2001:30::/28",
)

# ATT&CK technique names by id.
TECHNIQUE_NAMES = {
    "T1110": "Brute Force",
    "T1078": "Valid Accounts",
    "T1566": "Phishing",
    "T1204": "User Execution",
    "T1046": "Network Service Scanning",
    "T1595": "Active Scanning",
    "T1071": "Application Layer Protocol",
    "T1041": "Exfiltration Over C2 Channel",
    "T1021": "Remote Services",
    "T1498": "Network Denial of Service",
    "T1499": "Endpoint Denial of Service",
    "T1048": "Exfiltration Over Alternative Protocol",
    "T1068": "Exploitation for Privilege Escalation",
    "T1134": "Access Token Manipulation",
    "T1190": "Exploit Public-Facing Application",
    "T1059": "Command and Scripting Interpreter",
    "T1203": "Exploitation for Client Execution",
    "T1110.001": "Password Guessing",
    "T1566.001": "Spearphishing Attachment",
    "T1001": "Data Obfuscation",
}

# Event type -> ordered technique ids; any other type gets DEFAULT_TECHNIQUES.
EVENT_TECHNIQUES = {
    "Failed Login Attempt": ("T1110", "T1078"),
    "Malware Detection": ("T1566", "T1204"),
    "Port Scan": ("T1046", "T1595"),
    "Suspicious Network Traffic": ("T1071", "T1041"),
    "Unauthorized Access": ("T1078", "T1021"),
    "DDoS Attack": ("T1498", "T1499"),
    "Data Exfiltration": ("T1041", "T1048"),
    "Privilege Escalation": ("T1068", "T1134"),
    "SQL Injection": ("T1190", "T1059"),
    "Cross-Site Scripting": ("T1190", "T1203"),
    "Brute Force Attack": ("T1110", "T1110.001"),
    "Phishing Attempt": ("T1566", "T1566.001"),
}
DEFAULT_TECHNIQUES = ("T1001",)


def technique_tag(technique_id: str) -> str:
    """Render one technique as '<id> - <name>'."""
    return f"{technique_id} - {TECHNIQUE_NAMES[technique_id]}"


# Risk-factor labels, in the order they are listed on an alert.
FACTOR_HIGH_ABUSE = "High Abuse Score"
FACTOR_WATCHLIST = "Suspicious Source IP"
FACTOR_COUNTRY = "High-Risk Country"
FACTOR_PORT = "High-Risk Port"
FACTOR_SEVERITY = "High Severity"

HIGH_RISK_COUNTRIES = ("RU", "CN", "IR", "KP")
# Destination ports that count as a risk factor (and toward the threat score).
FACTOR_PORTS = (22, 23, 135, 139, 445)
HIGH_SEVERITIES = ("High", "Critical")

# Rule scorer (points are in tenths so that the level edges compare exactly).
RULE_COUNTRIES = ("RU", "CN", "IR", "KP", "Unknown")
RULE_PORTS = (22, 23, 135, 139, 445, 993, 995)
RULE_EVENT_POINTS_10 = ("Malware Detection", "Data Exfiltration", "Privilege Escalation", "DDoS Attack")
RULE_EVENT_POINTS_5 = ("Port Scan", "Brute Force Attack", "SQL Injection", "Cross-Site Scripting")
RULE_SEVERITY_POINTS = {"Critical": 20, "High": 15, "Medium": 10}
RULE_SEVERITY_OTHER_POINTS = 5
RULE_LARGE_TRANSFER_BYTES = 50000
LOW_MAX_POINTS = 30
MEDIUM_MAX_POINTS = 60

# Response playbook: risk level -> ordered actions. Other levels only log.
DEFAULT_PLAYBOOK = {
    "Low": ("log", "monitor"),
    "Medium": ("log", "monitor", "email_alert"),
    "High": ("log", "monitor", "email_alert", "create_ticket", "block_ip"),
}
FALLBACK_ACTIONS = ("log",)
KNOWN_ACTIONS = ("log", "monitor", "email_alert", "create_ticket", "block_ip", "quarantine")

LEVELS = ("Low", "Medium", "High")

# Case severity by lower-cased alert severity; anything else is 1.
CASE_SEVERITY = {"low": 1, "medium": 2, "high": 3, "critical": 4}
CASE_TLP = 2
OBSERVABLE_MESSAGE = "Automatically extracted from security alert"

# Id prefixes of feed alerts: SIEM items without an id get the prefix plus the
# run time as yyyyMMddHHmmss; endpoint events get the prefix plus their record id.
SIEM_ID_PREFIX = "WAZUH-"
ENDPOINT_ID_PREFIX = "SYSMON-"
# Name of an endpoint event id without a name below: the prefix plus the id.
ENDPOINT_OTHER_EVENT_PREFIX = "Sysmon Event "

# Endpoint event names by event id.
ENDPOINT_EVENT_NAMES = {
    1: "Process Creation",
    2: "File Creation Time Changed",
    3: "Network Connection",
    5: "Process Terminated",
    7: "Image Loaded",
    8: "CreateRemoteThread",
    10: "Process Accessed",
    11: "File Created",
    12: "Registry Event",
    13: "Registry Value Set",
    22: "DNS Query",
}
# Endpoint scoring fragments (matched on lower-cased text).
SUSPICIOUS_PROCESSES = ("powershell.exe", "cmd.exe", "rundll32.exe", "regsvr32.exe")
SUSPICIOUS_COMMAND_FRAGMENTS = ("base64", "encoded", "bypass", "hidden", "downloadstring")
ENDPOINT_INTERNAL_PREFIXES = ("10.", "192.168.", "172.")

# Canonical alert defaults.
ALERT_DEFAULTS = {
    "id": "UNKNOWN",
    "source_ip": "0.0.0.0",
    "destination_ip": "0.0.0.0",
    "event_type": "Unknown",
    "description": "No description",
    "severity": "Low",
    "user_agent": "Unknown",
    "protocol": "TCP",
    "status": "New",
}
