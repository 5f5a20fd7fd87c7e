"""Threat report taxonomy: categories, markings, entity types and well-known names."""

# Report categories, each with a hypothesis for zero-shot classification. Their order defines the
# layout of score vectors and breaks ties between scores.
CATEGORY_DESCRIPTIONS = {
    "apt": "a government-backed group stays hidden in a network for months to spy on its owner",
    "malware": "analysts take a harmful program apart to see how it infects and controls machines",
    "phishing": "forged messages lure people to a fake login page or into opening an attachment",
    "vulnerability": "a vendor discloses a weakness in its product and urges customers to update",
    "ransomware": "criminals lock an organization's files and demand payment for the key",
    "supply_chain": "victims are reached through a tampered package from a trusted supplier",
    "insider_threat": "a member of staff or a contractor misuses the privileges of their job",
    "ddos": "a botnet sends so much traffic that a site goes offline",
    "data_exfiltration": "confidential records are copied out of a network to an outside server",
    "zero_day": "attackers use a bug in the wild before its maker knows of it or has a fix",
}
CATEGORIES = tuple(CATEGORY_DESCRIPTIONS)

# Severities (highest to lowest), intelligence sources, and TLP markings (least to most restrictive).
SEVERITIES = ("critical", "high", "medium", "low", "informational")
SOURCES = ("OSINT", "SIGINT", "HUMINT", "TECHINT", "PARTNER")
TLP_MARKERS = ("WHITE", "GREEN", "AMBER", "RED")

# Classifier identifiers stored with predictions, and the fallback label for unclassified text.
LINEAR_CLASSIFIER = "tfidf_sgd"
TRANSFORMER_CLASSIFIER = "transformer"
NO_LABEL = "unknown"

# Entity mention subtypes and the groups they are stored under. Indicators use ``ioc_<type>``.
ACTOR = "threat_actor"
MALWARE = "malware"
TECHNIQUE = "mitre_technique"
IOC_PREFIX = "ioc_"
IOC_SUBTYPES = (
    "ioc_cve",
    "ioc_ipv4",
    "ioc_sha256",
    "ioc_md5",
    "ioc_domain",
    "ioc_email",
)
NAME_SUBTYPES = (ACTOR, MALWARE)
ALL_SUBTYPES = (*NAME_SUBTYPES, TECHNIQUE, *IOC_SUBTYPES)
SUBTYPE_TO_GROUP = {
    ACTOR: "threat_actors",
    MALWARE: "malware",
    TECHNIQUE: "mitre_techniques",
}
IOC_GROUP = "iocs"
ENTITY_GROUPS = (*SUBTYPE_TO_GROUP.values(), IOC_GROUP)
UNKNOWN_TECHNIQUE = "Unknown Technique"

# Publicly reported threat actors, used when no dictionary is provided.
WELL_KNOWN_ACTORS = (
    "APT28",
    "APT29",
    "APT41",
    "BlackCat",
    "Charming Kitten",
    "Conti",
    "Cozy Bear",
    "DarkSide",
    "Equation Group",
    "Fancy Bear",
    "FIN12",
    "FIN7",
    "Hafnium",
    "Kimsuky",
    "Lazarus Group",
    "LockBit",
    "MuddyWater",
    "Nobelium",
    "OilRig",
    "REvil",
    "Salt Typhoon",
    "Sandworm",
    "Scattered Spider",
    "Turla",
    "Volt Typhoon",
)

# Publicly reported malware families, used when no dictionary is provided.
WELL_KNOWN_MALWARE = (
    "BADFLICK",
    "BazarLoader",
    "BlackEnergy",
    "BlackMatter",
    "CHOPSTICK",
    "Cobalt Strike",
    "Conti Ransomware",
    "DarkSide Ransomware",
    "Emotet",
    "IcedID",
    "Industroyer",
    "Mimikatz",
    "NotPetya",
    "Pegasus",
    "PlugX",
    "QakBot",
    "Ryuk",
    "ShadowPad",
    "Snake Malware",
    "SolarWinds SUNBURST",
    "TrickBot",
    "Triton",
    "WannaCry",
)

# Common MITRE ATT&CK techniques by id, used when no catalog is provided.
WELL_KNOWN_TECHNIQUES = {
    "T1003": "OS Credential Dumping",
    "T1021": "Remote Services",
    "T1027": "Obfuscated Files or Information",
    "T1053": "Scheduled Task/Job",
    "T1055": "Process Injection",
    "T1059": "Command and Scripting Interpreter",
    "T1059.001": "PowerShell",
    "T1059.003": "Windows Command Shell",
    "T1071": "Application Layer Protocol",
    "T1078": "Valid Accounts",
    "T1082": "System Information Discovery",
    "T1087": "Account Discovery",
    "T1098": "Account Manipulation",
    "T1110": "Brute Force",
    "T1133": "External Remote Services",
    "T1134": "Access Token Manipulation",
    "T1190": "Exploit Public-Facing Application",
    "T1486": "Data Encrypted for Impact",
    "T1547": "Boot or Logon Autostart Execution",
    "T1548": "Abuse Elevation Control Mechanism",
    "T1557": "Adversary-in-the-Middle",
    "T1560": "Archive Collected Data",
    "T1566": "Phishing",
    "T1569": "System Services",
    "T1583": "Acquire Infrastructure",
    "T1595": "Active Scanning",
}
