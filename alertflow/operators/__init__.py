"""DataFrame-to-DataFrame operators: normalize, enrich, triage, respond, report."""
