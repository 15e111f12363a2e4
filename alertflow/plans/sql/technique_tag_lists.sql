-- Ordered ATT&CK tags per alert by exact event type.
SELECT id, event_type,
  CASE event_type
    WHEN 'Failed Login Attempt' THEN ['T1110 - Brute Force', 'T1078 - Valid Accounts']
    WHEN 'Malware Detection' THEN ['T1566 - Phishing', 'T1204 - User Execution']
    WHEN 'Port Scan' THEN ['T1046 - Network Service Scanning', 'T1595 - Active Scanning']
    WHEN 'Suspicious Network Traffic' THEN ['T1071 - Application Layer Protocol', 'T1041 - Exfiltration Over C2 Channel']
    WHEN 'Unauthorized Access' THEN ['T1078 - Valid Accounts', 'T1021 - Remote Services']
    WHEN 'DDoS Attack' THEN ['T1498 - Network Denial of Service', 'T1499 - Endpoint Denial of Service']
    WHEN 'Data Exfiltration' THEN ['T1041 - Exfiltration Over C2 Channel', 'T1048 - Exfiltration Over Alternative Protocol']
    WHEN 'Privilege Escalation' THEN ['T1068 - Exploitation for Privilege Escalation', 'T1134 - Access Token Manipulation']
    WHEN 'SQL Injection' THEN ['T1190 - Exploit Public-Facing Application', 'T1059 - Command and Scripting Interpreter']
    WHEN 'Cross-Site Scripting' THEN ['T1190 - Exploit Public-Facing Application', 'T1203 - Exploitation for Client Execution']
    WHEN 'Brute Force Attack' THEN ['T1110 - Brute Force', 'T1110.001 - Password Guessing']
    WHEN 'Phishing Attempt' THEN ['T1566 - Phishing', 'T1566.001 - Spearphishing Attachment']
    ELSE ['T1001 - Data Obfuscation']
  END AS mitre_tags
FROM canonical
