"""Fixed reference values of the register: legal forms, cantons, keyword classes.

These values define the published meaning of the marts and the semantic
layer; they are stated here once, in natural order, so every job agrees.
"""

from __future__ import annotations

# Legal forms of the register: id, German name, English name, abbreviation,
# and a one-line description of our own.
LEGAL_FORMS = [
    (1, "Einzelunternehmen", "Sole Proprietorship", None,
     "A business owned and run by one natural person who is personally liable."),
    (2, "Kollektivgesellschaft", "General Partnership", None,
     "Two or more partners trading together, each liable without limit."),
    (3, "Aktiengesellschaft", "Stock Company", "AG",
     "A company with share capital divided into shares; liability limited to its assets."),
    (4, "Kommanditgesellschaft", "Limited Partnership", None,
     "A partnership with at least one partner of unlimited and one of limited liability."),
    (5, "Gesellschaft mit beschränkter Haftung", "Limited Liability Company", "GmbH",
     "A company whose members hold capital contributions; liability limited to its assets."),
    (6, "Genossenschaft", "Cooperative", None,
     "A member-owned association pursuing the common economic interests of its members."),
    (7, "Verein", "Association", None,
     "An association of persons pursuing an idealistic, non-economic purpose."),
    (8, "Stiftung", "Foundation", None,
     "Assets dedicated by a founder to a specific purpose, run without owners."),
]

# The 26 cantons, by two-letter code, in alphabetical order.
CANTONS = [
    "AG", "AI", "AR", "BE", "BL", "BS", "FR", "GE", "GL", "GR", "JU", "LU", "NE",
    "NW", "OW", "SG", "SH", "SO", "SZ", "TG", "TI", "UR", "VD", "VS", "ZG", "ZH",
]

# Company statuses of the register: active and deleted.
STATUS_ACTIVE = "EXISTIEREND"
STATUS_DELETED = "GELOESCHT"
ACCEPTED_STATUSES = [STATUS_ACTIVE, STATUS_DELETED]

# Activity classes of a gazette notice, tested in this order against the
# message text (case-insensitive substrings); the first match wins.
ACTIVITY_TYPES = [
    ("Formation", ["gründung", "constitution"]),
    ("Dissolution", ["auflösung", "dissolution"]),
    ("Capital Change", ["kapital", "capital"]),
    ("Address Change", ["adresse", "address"]),
    ("Management Change", ["verwaltung", "administration"]),
    ("Purpose Change", ["zweck", "purpose"]),
    ("Merger", ["fusion", "merger"]),
]

# Change categories of a mutation key, tested in this order against the key
# (case-insensitive substrings); the first match wins.
CHANGE_CATEGORIES = [
    ("Management", ["organ", "verwaltung"]),
    ("Capital", ["kapital", "capital"]),
    ("Address", ["adresse", "address"]),
    ("Purpose", ["zweck", "purpose"]),
    ("Name", ["name", "firma"]),
    ("Dissolution", ["auflösung", "dissolution"]),
    ("Formation", ["gründung", "formation"]),
]

# Recency buckets: label and age limit in days (inclusive), youngest first.
RECENCY_BUCKETS = [("Last 30 days", 30), ("Last 90 days", 90), ("Last year", 365)]
RECENCY_OLDER = "Older"

# Language region of each canton. FR is in none of the lists.
LANGUAGE_REGIONS = [
    ("French", ["GE", "JU", "NE", "VD", "VS"]),
    ("Italian", ["TI"]),
    ("German", ["AG", "AI", "AR", "BE", "BL", "BS", "GL", "GR", "LU", "NW", "OW", "SG",
                "SH", "SO", "SZ", "TG", "UR", "ZG", "ZH"]),
]

# Economic class of each canton. FR is in none of the lists.
ECONOMIC_REGIONS = [
    ("Major Economic Centers", ["BS", "GE", "ZG", "ZH"]),
    ("Regional Centers", ["AG", "BE", "SG", "TI", "VD"]),
    ("Smaller Cantons", ["BL", "GR", "JU", "LU", "NE", "SH", "SO", "TG", "VS"]),
    ("Alpine Cantons", ["AI", "AR", "GL", "NW", "OW", "SZ", "UR"]),
]

# Cantons whose share of notices measures activity concentration (fixed list).
CONCENTRATION_CANTONS = ["BE", "GE", "VD", "ZH"]

# Business category of each legal form id.
BUSINESS_CATEGORIES = [
    ("Partnerships", [1, 2]),
    ("Corporations", [3, 4]),
    ("Limited Liability", [5]),
    ("Cooperatives", [6]),
    ("Non-Profit", [7, 8]),
]

# Liability class of each legal form id.
LIABILITY_TYPES = [
    ("Limited Liability", [3, 5]),
    ("Unlimited/Mixed Liability", [1, 2, 4]),
    ("Association/Non-Profit", [6, 7, 8]),
]

OTHER = "Other"
UNKNOWN_CANTON = "Unknown"

# The 27 top-level keys of a company document as published by the register.
DOCUMENT_KEYS = [
    "uid", "uidFormatted", "chid", "chidFormatted", "ehraid", "legalFormId", "legalSeatId",
    "registerOfficeId", "name", "legalSeat", "status", "purpose", "cantonalExcerptWeb", "rabId",
    "shabDate", "deleteDate", "address", "shabPub", "translation", "oldNames", "auditFirms",
    "auditFirmFor", "branchOffices", "mainOffices", "furtherMainOffices", "hasTakenOver",
    "wasTakenOverBy",
]
